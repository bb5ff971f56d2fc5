"""Queries that run each corpus operator over a full table, with signature `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet`, `embeddings.parquet` and
`conversations.parquet`, each either a file or a directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from skytally.llm import neighbours
from skytally.llm.chat import format_chats
from skytally.llm.language_id import identify_languages, train_language_model
from skytally.llm.lattice_likelihood import score_documents
from skytally.llm.mixing import plan_mix, assign_round_robin_weights
from skytally.llm.piece_encoding import encode
from skytally.llm.quality_rules import evaluate_quality
from skytally.llm.repeats import split_on_repeats
from skytally.llm.simhash import near_duplicate_groups
from skytally.llm.vocabulary import load_vocabulary

# Mixing weights, assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stats and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 other vectors by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    index = neighbours.build_index(vectors)
    calibration = neighbours.calibrate(index, queries, k=20)
    results = neighbours.search(index, queries, k=20, visits=calibration.visits)
    return results.withColumn("calibrated_recall", lit(calibration.recall))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the size of the corpus, sampling each document at most twice."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    return encode(read_table(spark, data_dir, "documents"), load_vocabulary())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "proportions"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with reply spans, dropping any that prefix a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once.

    `n_passages` and `n_passage_bytes` measure its repeated passages of over 50 words, including
    those that have too few bytes to be removed.
    """
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return split_on_repeats(
        read_table(spark, data_dir, "documents"), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        passage_bytes.alias("n_passage_bytes"),
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, load_vocabulary(), _is_held_out(folds=7))


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == 2
