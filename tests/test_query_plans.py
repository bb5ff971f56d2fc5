"""Tests for physical plan properties that determine how the jobs scale to large tables."""

import re

import pytest

from skytally.operators.responses import normalize_with_validation
from skytally.queries import all_queries
from skytally.session import session_settings
from skytally.sources import scratch

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir, explain):
    return lambda name: explain(QUERIES[name](spark, small_dir))


def test_responses_are_parsed_once_in_the_jvm_without_a_shuffle(
    spark, small_dir, plan_of, explain
):
    collector_plan = explain(
        normalize_with_validation(QUERIES["read_snapshots"](spark, small_dir))
    )
    for plan in (
        collector_plan,
        plan_of("normalize_snapshots"),
        plan_of("snapshot_load_counts"),
    ):
        assert plan.count("from_json") == 1
        assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        (
            "top_countries",
            "origin_country:string,velocity:double",
            "LessThan(velocity,Infinity)",
        ),
        ("hourly_trend", "timestamp:bigint", "IsNotNull(timestamp)"),
        ("country_counts", "origin_country:string", "IsNotNull(origin_country)"),
    ],
)
def test_counts_use_column_pruning_pushdown_and_partial_aggregation(
    plan_of, name, columns, pushed_filter
):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{columns}>" in plan and pushed_filter in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("aircraft_daily_distance", 2),
        ("map_replay_frames", 2),
        ("flight_legs", 3),
        ("takeoffs_and_landings", 3),
    ],
)
def test_shuffles_never_partition_by_aircraft_alone(plan_of, name, shuffles):
    shuffle_keys = re.findall(r"Exchange (\w+.*), \d+\), ENSURE", plan_of(name))
    assert len(shuffle_keys) == shuffles
    assert all(
        re.search(r"icao24#\d+, (timestamp|day|lane)#", key) for key in shuffle_keys
    )


def test_sampling_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial", plan_of("sample_map_positions")
    )


@pytest.mark.parametrize("limit", ["BROADCAST_BYTES", "BROADCAST_ROWS"])
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, explain, monkeypatch, limit
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for threshold, expected_join in (
            (10**6, "BroadcastHashJoin"),
            (10, "SortMergeJoin"),
        ):
            monkeypatch.setattr(scratch, limit, threshold)
            lookup_df = scratch.materialize_lookup_table(spark.range(100), "numbers")
            assert expected_join in explain(spark.range(1_000).join(lookup_df, "id"))
