from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from skytally.schemas import TREND_SCHEMA
from skytally.sources import scratch
from skytally.sources.store import Store
from tests.building import as_tuples, make_flight, make_df
from tests.comparing import assert_same_rows


def hours(spark, **counts):
    rows = [
        {"hour_slot": slot, "flights_per_hour": count} for slot, count in counts.items()
    ]
    return make_df(spark, rows, TREND_SCHEMA)


def test_append_is_idempotent_only_with_a_label(spark, store):
    rows = [make_flight(), make_flight()]
    assert store.flights.read().count() == 0
    for label in (None, None, "once", "once"):
        store.flights.append(make_df(spark, rows), label)
    store.flights.append(make_df(spark, []))
    assert_same_rows(store.flights.read(), as_tuples(rows * 3))


def test_catalog_reflects_append_and_replace(spark, store):
    assert spark.table(store.trend.name).collect() == []
    store.trend.append(hours(spark, a=1))
    assert spark.table(store.trend.name).collect() == [("a", 1)]
    store.trend.replace(store.trend.read().withColumn("flights_per_hour", lit(2)))
    assert spark.table(store.trend.name).collect() == [("a", 2)]


def test_store_reopens_from_root_path_alone(spark, tmp_path):
    root = str(tmp_path / "the crew's store")
    Store(spark, root, "first_catalog").trend.replace(hours(spark, a=1))
    reopened = Store(spark, root, "second_catalog")
    assert spark.table(reopened.trend.name).collect() == [("a", 1)]
    reopened.trend.upsert(hours(spark, b=2), ["hour_slot"])
    assert_same_rows(spark.table(reopened.trend.name), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.trend.replace(hours(spark, a=1))
    failing_df = spark.range(4, numPartitions=4).select(
        when(col("id") == 3, raise_error("disk full"))
        .otherwise("b")
        .alias("hour_slot"),
        col("id").alias("flights_per_hour"),
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(store.trend, write)(failing_df)
    assert store.trend.read().collect() == [("a", 1)]


def test_replace_removes_only_generations_from_same_run(spark, store):
    store.table("trend", TREND_SCHEMA).replace(hours(spark, a=0))
    for count in range(1, 5):
        store.trend.replace(hours(spark, a=count))
    assert [int(Path(path).name) for path in store.trend.superseded()] == [0, 1, 4]


def test_keyed_table_keeps_latest_record_across_compactions(spark, store):
    table = store.keyed_table("counts", TREND_SCHEMA, ["hour_slot"])
    table.COMPACT_AFTER = 2
    count_col = col("flights_per_hour")
    batches = [
        {"a": 1, "b": 1},
        {"a": 5},
        {"b": -7},
        {"c": 2},
        {"a": 3, "b": 6},
        {"d": 1},
    ]
    for batch_id, counts in enumerate(batches):
        for _ in range(2):
            table.upsert(
                hours(spark, **counts),
                batch_id,
                sequence=F.abs(count_col),
                deleted=count_col < 0,
            )
    assert table.log.generation >= 2
    for df in (table.read(), spark.table(f"{store.database}.counts")):
        assert_same_rows(df, [("a", 5), ("c", 2), ("d", 1)])


def test_store_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="no valid database name"):
        Store(spark, str(tmp_path), "two words")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_dir = Path(scratch.new_scratch_path(spark, "passing"))
        spark.range(3).write.parquet(str(scoped_dir))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "anything")
