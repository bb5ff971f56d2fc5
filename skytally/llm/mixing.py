"""Mix sources to target weights using balanced sampling.

Based on Deville and Tillé, "Efficient balanced sampling: the cube method" (2004).
"""

import random
from collections import deque
from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skytally.llm.corpus import (
    count_words,
    select_with_key,
    deduplicate_by_key,
    row_key,
    text_or_empty,
    replace_key_with_doc_id,
)
from skytally.llm.execution import stage
from skytally.sources.scratch import materialize_lookup_table

# Probabilities within this tolerance of 0 or 1 are rounded and treated as decided.
_ROUNDING_TOLERANCE = 1e-9


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources in code point order, with nulls last.

    Sources can have high cardinality (such as web hosts), so they are numbered within range
    partitions, and only the partition counts are shuffled to a single task.
    """
    order = asc_nulls_last("source")
    sources = documents.select("source").distinct().repartitionByRange(order)
    sources = stage(sources.withColumn("range", spark_partition_id()), "mix-ranges")
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = sources.groupBy("range").count().select("range", offset.alias("earlier"))
    source_idx = (
        col("earlier")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (source_idx % len(weight_cycle)).cast("int")
    ]
    return sources.join(broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Return one row per input row with its `copies` in the mix and their word count, `taken`.

    A total of `budget` times the corpus word count is allocated to sources by `weight`. Each
    `target` is capped at `max_epochs` times the `source_size`, and the excess is redistributed to
    the other sources. All documents in a source have the same expected number of copies. The cube
    method rounds these up or down while preserving the source's word and document totals; only its
    last two documents can introduce rounding error.

    Each source is sampled in blocks of about `block_size` documents. A block leaves at most two
    undecided, which are regrouped at the next level, so no task holds all of a large source.

    Null and empty texts have `size` 0. A null source is treated as its own source. Sources without
    words or a positive weight get no copies. Duplicate rows are sampled individually. The same rows
    and `seed` give the same mix, regardless of partitioning or ties in size.
    """
    return replace_key_with_doc_id(
        _build_mix_plan(documents, weights, budget, max_epochs, seed, block_size)
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Repeat each row, with all its columns, by the number of copies that `plan_mix` assigns."""
    plan = _build_mix_plan(documents, weights, budget, max_epochs, seed, block_size)
    copy_counts = (
        plan.filter("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    copy_counts = materialize_lookup_table(copy_counts, "mix-copies")
    documents = deduplicate_by_key(documents, plan)
    row = struct(documents["*"])
    joined = documents.join(copy_counts, row_key(documents) == copy_counts["key"])
    return joined.select(inline(array_repeat(row, copy_counts["copies"].cast("int"))))


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    block_size: int,
) -> DataFrame:
    if block_size < 4:
        raise ValueError("a block must hold at least 4 documents")
    stratum = struct("source").alias("stratum")
    sizes = stage(
        select_with_key(documents, stratum, count_words(text_or_empty()).alias("size")),
        "mix-sizes",
    )
    sources = stage(
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(
            weights.groupBy(stratum).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0))),
        "mix-sources",
    )
    total_words, max_source_documents = sources.agg(
        F.sum("source_size"), F.max("documents")
    ).first()
    targets = materialize_lookup_table(
        _compute_source_targets(sources, budget * (total_words or 0), max_epochs),
        "mix-targets",
    )
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = sizes.join(targets, "stratum").withColumn("copies", epochs)

    is_decided = col("copies") == floor("copies")
    documents_per_block = block_size
    levels = [_sample_blocks(units, documents_per_block, seed)]
    while documents_per_block < (max_source_documents or 0):
        documents_per_block *= block_size // 2
        levels.append(
            _sample_blocks(levels[-1].filter(~is_decided), documents_per_block, seed)
        )

    copies = col("copies").cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    decided = reduce(DataFrame.unionByName, levels).filter(is_decided)
    return decided.select(
        "key", "size", "source_size", "target", sampled_words, copies, "stratum.source"
    )


def _compute_source_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no more sources are capped."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        updated = (
            (word_budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * weight)
            ).drop("weight")
        words_per_weight = updated


def _sample_blocks(units: DataFrame, documents_per_block: int, seed: int) -> DataFrame:
    """Run the flight phase per block, and the landing phase once a source fits in one block."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "ascending"), ("draw", "ascending")])
        probs, whole_copies = np.modf(block["copies"].to_numpy())
        probs = probs.tolist()
        sizes = block["size"].to_pylist()
        undecided = run_flight_phase(
            probs, sizes, random.Random(block["draw"][0].as_py())
        )
        if block["documents"][0].as_py() <= documents_per_block:
            run_landing_phase(probs, sizes, undecided)
        block = block.drop_columns(["copies", "draw", "block"])
        return block.append_column("copies", pa.array(whole_copies + probs))

    num_blocks = ceil(col("documents") / documents_per_block)
    bucketed = units.withColumn(
        "draw", xxhash64("key", lit(seed), lit(documents_per_block))
    )
    bucketed = bucketed.withColumn("block", pmod("draw", num_blocks))
    sampled = bucketed.groupBy("stratum", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )
    return stage(sampled, "mix-level")


def run_flight_phase(
    probs: list[float], sizes: Sequence[int], rng: random.Random
) -> list[int]:
    """Round all but at most two probabilities to 0 or 1 in place; return the undecided indices.

    Each step moves three probabilities along the null space of the two constraints (their sum and
    their size-weighted sum) until one reaches a face of the cube. The direction is randomised to
    preserve each expected value. With `sizes` ascending, large documents are decided first.
    """
    undecided = deque(i for i, prob in enumerate(probs) if 0 < prob < 1)
    while len(undecided) > 2:
        large, middle, small = indices = (
            undecided.pop(),
            undecided.pop(),
            undecided.popleft(),
        )
        a, b, c = (sizes[i] for i in indices)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        deltas = [(i, delta) for i, delta in zip(indices, direction) if delta]
        max_forward = min(((delta > 0) - probs[i]) / delta for i, delta in deltas)
        max_backward = min((probs[i] - (delta < 0)) / delta for i, delta in deltas)
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, delta in deltas:
            prob = probs[i] + step * delta
            probs[i] = (
                prob
                if _ROUNDING_TOLERANCE < prob < 1 - _ROUNDING_TOLERANCE
                else round(prob)
            )
        undecided.extend(i for i in (middle, large) if 0 < probs[i] < 1)
        if 0 < probs[small] < 1:
            undecided.appendleft(small)
    return list(undecided)


def run_landing_phase(
    probs: list[float], sizes: Sequence[int], undecided: Sequence[int]
) -> None:
    """Round the undecided probabilities in place, minimising word error and then document error."""

    def rounding_error(vertex: Sequence[int]) -> tuple[float, float]:
        deltas = {i: rounded - probs[i] for i, rounded in zip(undecided, vertex)}
        word_error = sum(delta * sizes[i] for i, delta in deltas.items())
        return abs(word_error), abs(sum(deltas.values()))

    for i, rounded in zip(
        undecided, min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    ):
        probs[i] = rounded
