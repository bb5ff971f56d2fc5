import random
from collections import Counter

from pyspark.sql.functions import col, length

import corpus_pipeline
from skytally.llm.piece_encoding import decode
from tests.llm.building import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.measuring import movements


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, vocabulary):
    clean_texts = [generate_text(seed, 150) for seed in range(40)]
    # Both are under 400 bytes, but only the passage has over 50 words.
    passage = generate_text(100, 52)
    notice = generate_text(101, 47)
    assert all(250 <= len(text) < 398 for text in (passage, notice))
    dirty_texts = [
        clean_texts[0],
        clean_texts[1].replace("\n", " "),
        generate_text(102, 150).replace(" ", "$$$ "),
        f"{generate_text(103, 90)}. {passage}",
        f"{generate_text(104, 90)}! {passage}",
        f"{generate_text(105, 90)}. {notice}",
        f"{generate_text(106, 90)}! {notice}",
    ]
    rows = [
        *documents(clean_texts, source="b"),
        *documents(dirty_texts, 100),
        *make_edge_case_documents(),
    ]
    docs_df = make_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        run_stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs_df.collect())
    filtered, deduped, trimmed, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in outputs
    )

    edge_case_ids = [9010, 9100, None, 9102, 9102, 9103, 9103]
    assert filtered == Counter(
        [*range(40), 100, 101, 103, 104, 105, 106, *edge_case_ids]
    )
    assert deduped == trimmed == filtered - Counter([100, 101, 9102])
    texts = {row.doc_id: row.text for row in outputs[2]}
    assert [texts[doc_id] for doc_id in range(40)] == clean_texts
    assert (texts[103], texts[105]) == (f"{generate_text(103, 90)}.", dirty_texts[5])
    assert all(row.n_chars == len(row.text) for row in outputs[2])
    assert mixed.keys() <= trimmed.keys() and mixed.total() > trimmed.total()
    decoded = docs_df.select("doc_id", decode(col("ids"), vocabulary)).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text) for row in outputs[3]
    )


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(
    spark, tmp_path
):
    rng = random.Random(0)

    def make_words(count, word_length):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(count)
        )

    # Synthetic passages, ranging from the minimum byte length of 51 words up to 250 bytes.
    removable = [
        make_words(51, 1),
        make_words(70, 2),
        *(f"{make_words(1, n)} {make_words(50, 3)}" for n in (49, 50)),
    ]
    assert list(map(len, removable)) == [101, 209, 249, 250]
    texts, expected = [None, ""], [None, ""]
    for passage in [*removable, make_words(50, 1), make_words(50, 3)]:
        for marker in "12":
            prefix = generate_text(len(texts), 70) + marker
            suffix = marker + generate_text(100 + len(texts), 70)
            texts.append(prefix + passage + suffix)
            expected.append(prefix + suffix if passage in removable else texts[-1])
    repeated = make_words(51, 2)
    unique = make_words(400, 1)
    rows = (
        documents([*texts, f"{repeated}|{repeated}", unique])
        + documents([make_words(51, 1)], 100) * 2
    )

    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_corpus_df(spark, rows), str(tmp_path)
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        *expected,
        "|",
        unique,
        "",
        "",
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path, no_documents):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_near_duplicate_search_does_not_broadcast_probes(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, documents([generate_text(seed, 20) for seed in range(1_000)])
    )
    with movements() as exchanges:
        deduped_df = corpus_pipeline.keep_one_of_each_group(
            spark, docs_df, str(tmp_path)
        )
    assert deduped_df.count() == 1_000
    assert exchanges.rows("broadcast", "node", "fixed") == []
    assert max(exchanges.rows("shuffle", "node", "fixed")) > 30_000
