"""Tests for every named query against sample, messy and empty tables."""

import re
from pathlib import Path

import pytest

from skytally import schemas
from tests.building import write_landing_file
from tests.comparing import get_reference_sql
from tests.comparing_queries import QUERIES, checks_under_way

REFERENCE_SQL = {
    name: get_reference_sql(query)
    for name, query in QUERIES.items()
    if get_reference_sql(query)
}

# The messy dataset only has observations and change records. Malformed JSON is tested separately.
_OTHER_TABLES_PATTERN = "FROM (snapshots|flight_docs|relay_flights)"
CASES = [
    *((name, "sample") for name in REFERENCE_SQL),
    *(
        (name, "messy")
        for name in REFERENCE_SQL
        if not re.search(_OTHER_TABLES_PATTERN, REFERENCE_SQL[name])
    ),
    *((name, "empty") for name in QUERIES),
]


@pytest.fixture(scope="module")
def folders(small_dir, messy_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    write_landing_file(empty_dir / "flights.parquet", [], schemas.FLIGHTS)
    write_landing_file(empty_dir / "snapshots.parquet", [], schemas.SNAPSHOTS)
    write_landing_file(empty_dir / "flight_changes.parquet", [], schemas.CHANGES)
    write_landing_file(empty_dir / "flight_docs.parquet", [], schemas.DUMP_LINES)
    write_landing_file(empty_dir / "relay_flights.parquet", [], schemas.RELAY_FLIGHTS)
    return {"sample": small_dir, "messy": messy_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    cases = [(params["name"], folders[params["tables"]]) for params in selected_params]
    with checks_under_way(spark, cases) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(checks, folders, name, tables):
    rows_without_sql = checks[name, folders[tables]].result()
    assert name in REFERENCE_SQL or rows_without_sql == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == QUERIES.keys()
