import uuid

import pytest

from skytally import schemas
from skytally.cli import main
from tests.building import (
    MIDNIGHT_EPOCH,
    make_change_record,
    make_flight,
    write_landing_file,
    response,
    make_state_vector,
)

# The CLI commands reuse the active SparkSession.
pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def database():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def run(tmp_path, database):
    def run_on_store(command, *args):
        argv = [command, tmp_path / "store", *args, "--database", database]
        return main([str(arg) for arg in argv])

    return run_on_store


def write_poll_response(tmp_path, hour, aircraft):
    body = {
        "time": MIDNIGHT_EPOCH + 3_600 * hour,
        "states": [make_state_vector()] * aircraft,
    }
    return write_landing_file(tmp_path / "landed", [response(body)], schemas.SNAPSHOTS)


def test_end_to_end_from_ingestion_to_forecast(spark, run, tmp_path, capsys):
    assert run("collect", write_poll_response(tmp_path, hour=0, aircraft=1)) == 0
    assert (
        run(
            "collect",
            write_poll_response(tmp_path, hour=1, aircraft=2),
            "--follow",
            "--once",
        )
        == 0
    )
    assert run("analyse") == 0
    assert "|Aland         |3            |200.0    |" in capsys.readouterr().out

    assert (
        run("update-trend", write_poll_response(tmp_path / "more", hour=2, aircraft=3))
        == 0
    )
    assert run("forecast", "--output", tmp_path / "forecast") == 0
    assert (
        spark.read.parquet(str(tmp_path / "forecast")).first().rounded_prediction == 4
    )

    assert run("charts") == 0
    assert run("sql", "SELECT count(*) * 111 AS answer FROM flights_clean") == 0
    stdout = capsys.readouterr().out
    assert "2024-01-01 02:00:00" in stdout and "333" in stdout


def test_batch_and_streaming_pipelines_share_store(spark, run, tmp_path, database):
    assert run("run-batch", write_poll_response(tmp_path, hour=0, aircraft=1)) == 0
    assert (
        run("run-live", write_poll_response(tmp_path, hour=1, aircraft=2), "--once")
        == 0
    )
    assert run("follow", "--views", "summary", "markers", "--once") == 0
    assert spark.table(f"{database}.live_counts").collect() == [("Aland", 3, 1)]
    assert spark.table(f"{database}.summary").collect() == [("Aland", 3, 200.0)]


def test_maintenance_commands(spark, run, tmp_path, database):
    change_log = [
        make_change_record(1, new=make_flight()),
        make_change_record(2, new=make_flight(timestamp=0)),
    ]
    changes_dir = write_landing_file(tmp_path / "changes", change_log, schemas.CHANGES)
    dump_dir = write_landing_file(
        tmp_path / "dump", [{"line_id": 1, "doc": '{"id":"a"}'}], schemas.DUMP_LINES
    )

    assert run("import-dump", dump_dir) == 0
    assert run("apply-changes", changes_dir) == 0
    views = ("recent_records", "history")
    assert run("follow", "--changes", changes_dir, "--views", *views, "--once") == 0
    assert run("archive", tmp_path / "archive") == 0
    assert run("roll-up") == 0
    assert run("export", tmp_path / "export") == 0

    tables = ("imported_flights", "recent_records", "expired_totals", "flights")
    assert [spark.table(f"{database}.{name}").count() for name in tables] == [
        1,
        2,
        1,
        1,
    ]
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 2
    assert spark.read.json(str(tmp_path / "export")).count() == 1


def test_named_query_writes_full_result(spark, small_dir, tmp_path):
    assert (
        main(["query", "top_countries", small_dir, "--output", str(tmp_path / "top")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_failure_is_logged_and_returns_exit_code_one(run, caplog):
    assert run("forecast", "--model", "forest") == 1
    assert run("follow", "--views", "replica") == 1
    assert "trend.csv does not exist" in caplog.text and "need --changes" in caplog.text
