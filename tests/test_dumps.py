"""Tests for dump imports and schema audits, using synthetic and deliberately malformed lines."""

from skytally.operators.dumps import schema_audit
from skytally.plans.maintenance import ImportReport, import_dump
from skytally.schemas import DUMP_LINES
from tests.building import make_df
from tests.comparing import assert_same_rows


def dump(spark, *docs):
    return make_df(
        spark, [{"line_id": n, "doc": doc} for n, doc in enumerate(docs)], DUMP_LINES
    )


def test_import_keeps_latest_valid_line_per_id_and_quarantines_invalid_lines(
    spark, store
):
    lines_df = dump(
        spark,
        '{"id":"a","callsign":"OLD","velocity":1.5}',
        '{"velocity":7,"id":"\\u0061","Velocity":9,"relay":{"id":"z","timestamp":5}}',
        '{"id":"a","callsign":"CUT',
        '{"id":"b","callsign":"","latitude":[],"on_ground":"n/a","timestamp":12}',
        '{"id":7}',
        '{"relay":{"id":"c"}}',
        '["id"]',
        "  ",
        None,
    )
    for _ in range(2):
        assert import_dump(store, lines_df) == ImportReport(
            9, imported=2, superseded=1, quarantined=6
        )
    assert_same_rows(
        store.imported_flights.read(),
        [
            ("a", None, None, None, None, None, 7.0, None, None),
            ("b", None, "", None, None, None, None, None, 12),
        ],
    )
    assert_same_rows(
        store.quarantine.read(),
        [
            (2, "no_json_object", '{"id":"a","callsign":"CUT'),
            (4, "no_text_id", '{"id":7}'),
            (5, "no_text_id", '{"relay":{"id":"c"}}'),
            (6, "no_json_object", '["id"]'),
            (7, "blank_line", "  "),
            (8, "blank_line", None),
        ],
    )


def test_schema_audit_lists_top_level_keys_with_type_of_last_value(spark):
    lines_df = dump(
        spark,
        '{"a":1,"a":"last","A":{"x":1,"x":2}}',
        '{"a":"1","b.c":null,"":[{}]}',
        '{"a":1e3,"b.c":false}',
        "{}",
        "[1]",
        '"a"',
        '{"a":',
        None,
    )
    assert_same_rows(
        schema_audit(lines_df),
        [
            ("a", "string", 2, 0.5, 0),
            ("a", "number", 1, 0.25, 2),
            ("A", "object", 1, 0.25, 0),
            ("b.c", "null", 1, 0.25, 1),
            ("b.c", "boolean", 1, 0.25, 2),
            ("", "array", 1, 0.25, 1),
        ],
    )
