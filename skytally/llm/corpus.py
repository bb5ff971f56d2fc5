"""Shared document helpers: word counting, UTF-8 encoding and row keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_count,
    struct,
    to_json,
)

from skytally.sources.scratch import materialize_lookup_table

# Words are delimited by ASCII whitespace, matching Python's `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"


def text_or_empty() -> Column:
    """Return the `text` column, treating null as empty."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(documents: DataFrame) -> Column:
    """Build the key used to join results back to their documents.

    The key is null-safe and distinguishes different texts that share an id.
    """
    doc_id = documents["doc_id"].cast("long").alias("doc_id")
    return struct(doc_id, F.hash(documents["text"]).alias("text_hash"))


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's `key` along with the given columns."""
    return documents.select(row_key(documents).alias("key"), *columns)


def replace_key_with_doc_id(results: DataFrame) -> DataFrame:
    """Replace the `key` column with its `doc_id` field."""
    return results.select(
        "key.doc_id", *(name for name in results.columns if name != "key")
    )


def exclude_keys(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `key` appears in `excluded`, preserving all columns."""
    keys = materialize_lookup_table(excluded.select("key").distinct(), "unwanted")
    return documents.join(keys, row_key(documents) == keys["key"], "left_anti")


def deduplicate_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row for each `key` that is duplicated in `keys`. Other rows are not shuffled."""
    duplicate_keys = materialize_lookup_table(
        keys.groupBy("key").count().filter("count > 1"), "repeated"
    )
    if duplicate_keys.isEmpty():
        return documents
    is_duplicate = row_key(documents) == duplicate_keys["key"]
    row = struct(documents["*"])
    deduplicated = (
        documents.join(duplicate_keys, is_duplicate, "left_semi")
        .groupBy(row_key(documents))
        .agg(min_by(row, to_json(row)).alias("row"))
    )
    return documents.join(duplicate_keys, is_duplicate, "left_anti").union(
        deduplicated.select("row.*")
    )
