import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from skytally.llm import queries
from skytally.llm.components import connected_components
from skytally.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.building import (
    make_corpus_df,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.measuring import movements

ROWS = [
    *documents([generate_text(1, 3000) + f" ending {i}" for i in range(30)]),
    *documents([generate_text(2, 40), generate_text(2, 40).upper()] * 20, 100),
    (200, "four words tie votes", "xx", "a"),
    *make_edge_case_documents(),
]


def brute_force_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_clusters(fingerprints, max_distance=3):
    clusters = []
    for fp in set(fingerprints):
        neighbors = [
            c
            for c in clusters
            if any((fp ^ other).bit_count() <= max_distance for other in c)
        ]
        clusters = [cluster for cluster in clusters if cluster not in neighbors] + [
            {fp}.union(*neighbors)
        ]
    return {fp: frozenset(cluster) for cluster in clusters for fp in cluster}


def expected_rows(rows):
    fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    clusters = brute_force_clusters(fp for _, fp in fingerprints)
    non_null_pairs = sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_cluster = {clusters[fp]: doc_id for doc_id, fp in non_null_pairs}
    return Counter(
        (doc_id, f"{fp:016x}", min_id_by_cluster.get(clusters[fp]))
        for doc_id, fp in fingerprints
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    actual = near_duplicate_groups(make_corpus_df(spark, ROWS)).collect()
    assert Counter(map(tuple, actual)) == expected_rows(ROWS)


def test_groups_match_brute_force_on_sample_documents(
    spark, medium_dir, sample_documents
):
    actual = queries.simhash_groups(spark, medium_dir).collect()
    assert Counter(map(tuple, actual)) == expected_rows(sample_documents.values())


def test_deduplication_keeps_one_full_row_per_group(spark):
    corpus_df = make_corpus_df(spark, ROWS)
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    expected = Counter(
        doc_id for doc_id, _, min_id in expected_rows(ROWS) if doc_id == min_id
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected


def test_splitting_oversized_buckets_preserves_components(spark):
    rng, fingerprints = random.Random(4), set()
    # Pairs at Hamming distance 3 or 4, whose shared bits skew them into a few buckets.
    for free_bits, shift in ((64, 0), (32, 0), (32, 32), (16, 48), (16, 16)):
        base_fp = rng.getrandbits(64)
        for _ in range(40):
            fp = base_fp ^ rng.getrandbits(free_bits) << shift
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.choice((3, 3, 4)))
            )
            fingerprints |= {fp, fp ^ flip_mask}

    def to_signed(value):
        return value - (value >> 63 << 64)

    nodes_df = spark.createDataFrame(
        [(to_signed(fp),) for fp in fingerprints], "node long"
    ).coalesce(2)
    actual = dict(hamming_components(nodes_df, max_distance=3, bucket_size=8).collect())
    roots = {
        to_signed(fp): min(map(to_signed, c))
        for fp, c in brute_force_clusters(fingerprints).items()
    }
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(-19, 20), -20) | {
        51: 50
    }


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_table_has_no_groups(no_documents, operator):
    assert operator(no_documents).collect() == []


def test_does_not_broadcast_per_document_tables(spark):
    rows = documents([generate_text(seed, 20) for seed in range(300)])
    with movements() as metrics:
        groups_df = near_duplicate_groups(make_corpus_df(spark, rows))
        metrics.run(groups_df)
    assert Counter(map(tuple, groups_df.collect())) == expected_rows(rows)
    assert max(metrics.rows("broadcast"), default=0) < len(rows)
