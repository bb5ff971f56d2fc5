"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Every stage takes `(spark, docs, sf_dir)`, and all but the last return the columns of `docs`. Null,
empty and very long texts, ties, duplicate rows and empty tables are handled as documented by each
stage's operator. Extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skytally.llm.execution import stage
from skytally.llm.mixing import mix_sources, assign_round_robin_weights
from skytally.llm.piece_encoding import encode
from skytally.llm.quality_rules import drop_low_quality
from skytally.llm.queries import SOURCE_WEIGHTS, read_table
from skytally.llm.repeats import remove_spans, find_repeated_spans
from skytally.llm.simhash import drop_near_duplicates
from skytally.llm.vocabulary import load_vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages that have at least 400 bytes or more than 50 words.

    The search window is 250 bytes, or 101 bytes (the minimum for 51 words) where 51 words take
    fewer than 250. Rows are kept even if all their text is removed, and `n_chars` is recomputed.
    """
    spans = find_repeated_spans(docs, min_bytes=250, min_words=51)
    deduplicated = remove_spans(docs, spans, spare=(50, 399))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to two times so each source reaches its target share of words."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece `ids`, verified by decoding. Null text yields null ids."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
