"""Tests for API response parsing. The bodies are synthetic, and many are deliberately malformed."""

import json
import random

import pytest

from skytally.operators import responses
from skytally.operators.quality import collector_health
from skytally.schemas import FLIGHTS, SNAPSHOTS
from tests.building import MIDNIGHT_EPOCH, make_df, response, make_state_vector
from tests.comparing import assert_same_rows

CAP = 3

# Each case is (HTTP status, body, expected outcome), with V standing for a valid state vector.
# The outcome is a rejection reason, or the timestamp and the loaded, skipped and truncated counts.
CASES = {
    "repeated vectors": (200, '{"time":100,"states":[V,V]}', (100, 2, 0, 0)),
    "other keys": (
        200,
        ' {\n"relay":{"time":5}, "st\\u0061tes":[V], "time":7}\n',
        (7, 1, 0, 0),
    ),
    "no states": (200, '{"time":100,"relay":{"states":null}}', (100, 0, 0, 0)),
    "empty object": (200, "{}", (999, 0, 0, 0)),
    "no time": (200, '{"Time":1,"states":[V]}', (999, 1, 0, 0)),
    "null time": (200, '{"time":null,"states":[V]}', (None, 1, 0, 0)),
    "text as time": (200, '{"time":"n/a","states":[V]}', (None, 1, 0, 0)),
    "fraction as time": (200, '{"time":100.5,"states":[V]}', (None, 1, 0, 0)),
    "whole time with a point": (200, '{"time":100.0,"states":[V]}', (100, 1, 0, 0)),
    "whole time with an exponent": (
        200,
        '{"time":1.7e9,"states":[V]}',
        (1_700_000_000, 1, 0, 0),
    ),
    "huge time": (200, '{"time":99999999999999999999,"states":[V]}', (None, 1, 0, 0)),
    "repeated key": (200, '{"time":1,"time":2,"states":[V]}', (2, 1, 0, 0)),
    "empties use the cap": (
        200,
        '{"time":100,"states":[null,[ ],V,V]}',
        (100, 1, 2, 1),
    ),
    "junk past the cap": (
        200,
        '{"states":[V,V,V,["a2"],7,{"a":1,"a":2}]}',
        (999, 3, 0, 3),
    ),
    "bad status": (429, '{"time":100,"states":[V]}', "http_status"),
    "no answer": (None, None, "http_status"),
    "null body": (200, None, "bad_json"),
    "empty body": (200, "", "bad_json"),
    "blank body": (200, " \n", "bad_json"),
    "html": (200, "<html>", "bad_json"),
    "cut short": (200, '{"time":100,"states":[V', "bad_json"),
    "cut after the states": (200, '{"time":100,"states":[V]', "bad_json"),
    "text after the object": (200, '{"time":100,"states":[V]} oops', "bad_json"),
    "two objects": (200, '{"states":[V]},{"states":[V]}', "bad_json"),
    "closing brackets after the object": (200, '{"states":[V]}]}', "bad_json"),
    "single quotes": (200, "{'time':100}", "bad_json"),
    "bare NaN": (200, '{"time":NaN,"states":[V]}', "bad_json"),
    "array": (200, "[V]", "bad_json"),
    "array of an object": (200, '[{"states":[V]}]', "bad_json"),
    "json null": (200, "null", "bad_json"),
    "json text": (200, '""', "bad_json"),
    "text as states": (200, '{"states":""}', "bad_json"),
    "object as states": (200, '{"states":{}}', "bad_json"),
    "null states": (200, '{"time":100,"states":null}', "null_states"),
    "nine slots": (200, '{"states":[V,[0,1,2,3,4,5,6,7,8]]}', "short_vector"),
    "one null slot": (200, '{"states":[V,[null]]}', "short_vector"),
    "number as entry": (200, '{"states":[V,0]}', "short_vector"),
    "text as entry": (200, '{"states":[V,"[]"]}', "short_vector"),
    "object as entry": (200, '{"states":[V,{}]}', "short_vector"),
}
LANDED_RESPONSES = {
    name: response(body and body.replace("V", json.dumps(make_state_vector())), status)
    for name, (status, body, _) in CASES.items()
}


@pytest.fixture(scope="module")
def landed(spark):
    return make_df(spark, LANDED_RESPONSES.values(), SNAPSHOTS)


@pytest.fixture(scope="module")
def outcomes(landed):
    validated_df = responses.validate_responses(landed, CAP)
    counts = {
        row[0]: tuple(row[1:]) for row in responses.load_counts(validated_df).collect()
    }
    return counts | {
        row.snapshot_id: row.reason
        for row in responses.rejected(validated_df).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_validation_outcome(outcomes, case):
    assert outcomes[LANDED_RESPONSES[case]["snapshot_id"]] == CASES[case][2]


def test_only_unparseable_bodies_are_previewed(landed):
    rejected_df = responses.rejected(responses.validate_responses(landed, CAP))
    expected = [
        (row["snapshot_id"], reason, row["body"] if reason == "bad_json" else None)
        for row, (_, _, reason) in zip(LANDED_RESPONSES.values(), CASES.values())
        if isinstance(reason, str)
    ]
    assert_same_rows(rejected_df, expected)


def test_single_pass_matches_separate_normalization_and_validation(landed):
    combined_df = responses.normalize_with_validation(landed, CAP)
    validated_df = responses.validate_responses(landed, CAP)
    observations = responses.normalize_snapshots(landed, CAP).collect()
    expected_count = sum(
        outcome[1] for _, _, outcome in CASES.values() if isinstance(outcome, tuple)
    )

    assert len({row.id for row in observations}) == len(observations) == expected_count
    assert_same_rows(
        combined_df.filter("is_observation").select(*FLIGHTS.names), observations
    )
    for build_report in (responses.rejected, responses.load_counts):
        assert_same_rows(
            build_report(combined_df.filter("is_verdict")), build_report(validated_df)
        )


def reference_rejection_reason(body):
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json"
    states = document.get("states", []) if isinstance(document, dict) else "no object"
    if not isinstance(states, list):
        return "null_states" if states is None else "bad_json"
    valid_flags = (
        e in (None, []) or isinstance(e, list) and len(e) >= 10 for e in states[:CAP]
    )
    return None if all(valid_flags) else "short_vector"


def test_validation_of_fuzzed_bodies_matches_stdlib_json_parser(spark):
    rng = random.Random(9)
    seed_body = json.dumps(
        {
            "relay": {"a": [1]},
            "time": 100,
            "states": [make_state_vector(), None, [], [1]],
        }
    )

    def mutate(body):
        index = rng.randrange(len(body) + 1)
        fragment = rng.choice(
            [*'{}[],:"\\ \n\t0-.e/é', "", "", "null", '],"x":[', "},{"]
        )
        return body[:index] + fragment + body[index + rng.choice([0, 1, 1, 5, 999]) :]

    bodies = [mutate(seed_body) for _ in range(3_000)] + [
        mutate(mutate(seed_body)) for _ in range(3_000)
    ]
    validated_df = responses.validate_responses(
        make_df(spark, map(response, bodies), SNAPSHOTS), CAP
    )
    results = validated_df.select("body", "reason").collect()
    assert [
        row for row in results if row.reason != reference_rejection_reason(row.body)
    ] == []


def test_vector_fields_map_to_columns_and_type_mismatches_become_null(spark):
    states = [
        ["a1", " AA1 ", 'Đảo, "X"', 3, 4, 5.5, -6, 7, True, 9e1, 10, [1, [2]]],
        ["a2", "", "", 0, 0, "n/a", [], 0, "n/a", {"raw": 1}],
        [17, False, ["x"], 0, 0, True, "1.5", 0, 1, 0.001],
        [None] * 10,
    ]
    snapshots_df = make_df(
        spark, [response({"time": 100, "states": states})], SNAPSHOTS
    )
    assert_same_rows(
        responses.normalize_snapshots(snapshots_df).drop("id"),
        [
            ("a1", " AA1 ", 'Đảo, "X"', 5.5, -6.0, 90.0, True, 100),
            ("a2", "UNKNOWN", "", None, None, None, None, 100),
            (None, "UNKNOWN", None, None, None, 0.001, None, 100),
            (None, "UNKNOWN", None, None, None, None, None, 100),
        ],
    )


def test_large_response_is_truncated_to_80000_entries(spark):
    states = [make_state_vector(origin_country="Long name " * 20)] * 80_002
    snapshots_df = make_df(
        spark, [response({"time": 100, "states": states})], SNAPSHOTS
    )
    assert responses.normalize_snapshots(snapshots_df).count() == 80_000


def test_repeated_body_is_stale_only_after_successful_load(spark):
    body = {"time": 100, "states": [make_state_vector(), make_state_vector()]}
    next_day = MIDNIGHT_EPOCH + 86_400
    snapshots = [
        response(body, status_code=503, fetched_at=MIDNIGHT_EPOCH - 1),
        *(
            response(body, fetched_at=time)
            for time in (MIDNIGHT_EPOCH, MIDNIGHT_EPOCH, next_day)
        ),
        *(response("<html>", fetched_at=next_day) for _ in range(2)),
    ]
    health_df = (
        collector_health(make_df(spark, snapshots, SNAPSHOTS))
        .orderBy("day")
        .drop("day")
    )
    assert health_df.collect() == [
        (1, 1, 0, 0, 0, 0),
        (2, 0, 0, 2, 4, 1),
        (3, 0, 2, 1, 2, 1),
    ]
