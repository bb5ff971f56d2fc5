import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.mixing import (
    run_flight_phase,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
)
from skytally.session import session_settings
from tests.llm.building import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

ROWS = [
    *documents(
        [generate_text(seed, 5 + seed * 37 % 400) for seed in range(600)], source="hot"
    ),
    *documents(["all of one size"] * 50, 1000, source="tied"),
    *documents([None, " "], 2000, source="wordless"),
    *documents(["not wanted at all"], 3000, source="unweighted"),
    *make_edge_case_documents(),
]
WEIGHTS = [
    ("hot", 5000.0),
    ("tied", 5.0),
    ("wordless", 1.0),
    ("a", 4000.0),
    (None, 9000.0),
]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "source string, weight double")


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(make_corpus_df(spark, ROWS), weights, block_size=16).collect()


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = [0, 0, 3, 5, 5, 5, 20, 41, 90, 300]
    initial_probs = [0.5, 0.1, 0.9, 0.3, 0.3, 0.3, 0.7, 0.2, 0.6, 0.4]
    final_probs = []
    for seed in range(4000):
        probs = list(initial_probs)
        undecided = run_flight_phase(probs, sizes, random.Random(seed))
        assert sorted(undecided) == [i for i, prob in enumerate(probs) if 0 < prob < 1]
        assert len(undecided) <= 2
        final_probs.append(probs)
    assert np.sum(final_probs, axis=1) == pytest.approx(sum(initial_probs))
    assert np.dot(final_probs, sizes) == pytest.approx(np.dot(initial_probs, sizes))
    assert np.mean(final_probs, axis=0) == pytest.approx(initial_probs, abs=0.03)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 35, None: 55}
    docs_df = make_corpus_df(
        spark, [(1, "word " * size, "xx", source) for source, size in sizes.items()]
    )
    plan = plan_mix(docs_df, assign_round_robin_weights(docs_df, (3, 1, 2))).collect()
    # With a 300-word budget, B hits its cap immediately. The null source and é hit theirs
    # only after B's excess is redistributed.
    expected = {"B": 20, "a": 100, "é": 70, None: 110}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    sources = [
        *sorted([*(f"host{n}" for n in range(500)), "", "Z", "é", "\uffee", "🛫"]),
        None,
    ]
    docs_df = make_corpus_df(
        spark, [(1, "word", "xx", source) for source in sources[::-1] * 2]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned = assign_round_robin_weights(docs_df, (3, 1, 2, 7, 5)).collect()
    assert Counter(map(tuple, assigned)) == Counter(
        zip(sources, cycle((3, 1, 2, 7, 5)))
    )


def test_plan_includes_each_input_row_once(plan):
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, *_ in ROWS)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in plan
    )
    by_source = group_by_source(plan)
    assert not any(
        row.copies for row in by_source["wordless"] + by_source["unweighted"]
    )


@pytest.mark.parametrize("source", ["hot", "tied"])
def test_word_and_document_counts_are_balanced_across_blocks(plan, source):
    rows = group_by_source(plan)[source]
    epochs = rows[0].target / rows[0].source_size
    assert epochs % 1
    assert (
        abs(sum(row.taken for row in rows) - rows[0].target)
        <= max(row.size for row in rows) / 2
    )
    assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 2


def test_mix_matches_plan_regardless_of_partitioning(spark, weights, plan):
    docs_df = make_corpus_df(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix_sources(docs_df, weights, block_size=16)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_empty_input_returns_empty_plan(no_documents):
    assert (
        plan_mix(no_documents, assign_round_robin_weights(no_documents, (1,))).collect()
        == []
    )


def test_sample_sources_are_within_tolerance_of_targets(spark, medium_dir):
    source_groups = group_by_source(
        queries.source_mix(spark, medium_dir).collect()
    ).values()
    total_words = sum(row.size for rows in source_groups for row in rows)
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        1.5 * total_words
    )
    relative_errors = [
        abs(sum(row.taken for row in rows) / rows[0].target - 1)
        for rows in source_groups
    ]
    assert np.median(relative_errors) < 0.01 and max(relative_errors) < 0.1
