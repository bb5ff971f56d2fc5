"""Word frequency counts for a corpus."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.execution import Batches, Columns, split_batches, map_batches

# Arrow builds a new hash table on every call, so text is passed in chunks of this many bytes.
HASH_CHUNK_BYTES = 4 * 2**20


def count_distinct_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the `frequency` of each `word` that `tokenize` extracts from the `text` bytes.

    Counts are pre-aggregated before the shuffle, so each task shuffles one row per distinct word.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, size=HASH_CHUNK_BYTES):
            words, frequencies = tokenize(chunk["text"]).value_counts().flatten()
            yield {"word": words, "frequency": frequencies}

    partial_counts = map_batches(
        texts.select("text"), count_words, "word binary, frequency long"
    )
    return partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))
