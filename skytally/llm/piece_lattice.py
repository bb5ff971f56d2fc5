"""Tokenize words into subword pieces using a lattice built from DataFrame operations.

Each word's substrings are joined to the piece table, and the resulting edges are grouped by word. A
Viterbi fold keeps the best incoming edge at every position, and a second fold backtracks from the
end of the word. The criterion for the best edge depends on the model type (unigram or BPE).
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skytally.llm.execution import stage
from skytally.llm.vocabulary import Vocabulary
from skytally.session import session_settings

# Each word explodes into dozens of edges, so use far more tasks than the input size suggests.
_WORDS_PER_TASK = 40_000

# A word's edges are already contiguous, so sort aggregation is cheaper than hash aggregation.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

# Spark copies the accumulator at every step of a fold, so each backpointer is packed into one long:
# start position, model-specific field, piece id. Out-of-vocabulary characters get `_NO_ID`.
_FIELD_BITS = 22
_NO_ID = 2**_FIELD_BITS - 1

# The incoming edges at one position, longest first, as (length, piece table row or None).
_Edges = list[tuple[int, dict | None]]


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column to rows with distinct, non-empty `word`s, without shuffling the edges."""
    spark = words.sparkSession
    strategy = _create_path_strategy(vocabulary)
    pieces = spark.createDataFrame(strategy.piece_table())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, words.count() // _WORDS_PER_TASK
    )
    max_piece_len = max(map(len, vocabulary.pieces))
    word = col("word")
    start = col("start")
    end = col("end")
    lattice = (
        words.repartition(num_partitions, "word")
        .sortWithinPartitions(*words.columns)
        .withColumn("end", explode(sequence(lit(1), F.length(word))))
        .withColumn(
            "start", explode(sequence(greatest(end - max_piece_len, lit(0)), end - 1))
        )
        .withColumn("piece", word.substr(start + 1, end - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (end - start == 1))
        .groupBy(*words.columns)
        .agg(collect_list(struct("end", "start", *pieces.columns[1:])).alias("edges"))
    )
    with_backpointers = lattice.withColumn(
        "links", strategy.best_links(sort_array("edges"))
    )
    ids = _backtrack(col("links"), word, vocabulary.first_byte_id)
    with session_settings(spark, _SORT_AGGREGATE_CONF):
        return stage(
            with_backpointers.select(*words.columns, ids.alias("ids")), "piece-lexicon"
        )


class SafeSplitFinder:
    """Finds split points that preserve the tokenization of a word too long for one lattice group.

    The best path between two positions on the overall best path is independent of the surrounding
    text. The Viterbi recurrence therefore runs once over the word, with one backpointer per position.
    """

    def __init__(self, vocabulary: Vocabulary):
        strategy = _create_path_strategy(vocabulary)
        self._table = strategy.piece_table()
        self._best_edge = strategy.edge_chooser()
        self._longest = max(map(len, vocabulary.pieces))

    @cached_property
    def _edges_after(self) -> dict[str, _Edges]:
        """Map every suffix of a piece to the incoming edges at its end position."""
        rows = {row["piece"]: row for row in self._table.to_pylist()}
        suffixes = {piece[i:] for piece in rows for i in range(len(piece))}
        edges = {"": []}
        for suffix in sorted(suffixes, key=len):
            new_edges = (
                [(len(suffix), rows.get(suffix))]
                if suffix in rows or len(suffix) == 1
                else []
            )
            edges[suffix] = new_edges + edges[suffix[1:]]
        return edges

    def offsets(self, word: str, spacing: int) -> np.ndarray:
        """Return byte offsets of piece boundaries in `word`, roughly `spacing` bytes apart."""
        edges_by_suffix = self._edges_after
        lengths = bytearray(1)
        states = deque([0], self._longest)
        for end in range(1, len(word) + 1):
            edges, start = [(1, None)], end - 1
            while start >= 0 and (suffix_edges := edges_by_suffix.get(word[start:end])):
                edges, start = suffix_edges, start - 1
            length, state = self._best_edge(edges, states)
            lengths.append(length)
            states.append(state)

        end, offset = len(word), len(word.encode())
        split_offsets = [offset]
        while end:
            offset -= len(word[end - lengths[end] : end].encode())
            end -= lengths[end]
            if split_offsets[-1] - offset >= spacing:
                split_offsets.append(offset)
        return np.array(split_offsets)


def _create_path_strategy(vocabulary: Vocabulary) -> "_MergePaths | _LikelyPaths":
    return _MergePaths(vocabulary) if vocabulary.merges else _UnigramPaths(vocabulary)


def _pack_backpointer(edge: Column, model_field: Column) -> Column:
    high_bits = shiftleft(edge["start"].cast("long"), _FIELD_BITS) + model_field
    return shiftleft(high_bits, _FIELD_BITS) + coalesce(edge["id"], lit(_NO_ID))


def _backtrack(backpointers: Column, word: Column, first_byte_id: int) -> Column:
    """Return the ids on the best path, following `backpointers` (one per position) from the end."""

    def unpack_start(pointer: Column) -> Column:
        return shiftright(pointer, 2 * _FIELD_BITS).cast("int")

    def step_back(path: Column, position: Column) -> Column:
        extended = array_prepend(path, backpointers[position])
        return when(unpack_start(path[0]) == position, extended).otherwise(path)

    def unpack_ids(pointer: Column) -> Column:
        character = word.substr(unpack_start(pointer) + 1, lit(1))
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        byte_ids = transform(
            hex_bytes, lambda x: conv(x, 16, 10).cast("int") + first_byte_id
        )
        piece_id = pointer.bitwiseAND(_NO_ID).cast("int")
        return when(piece_id == _NO_ID, byte_ids).otherwise(array(piece_id))

    reversed_positions = sequence(F.length(word), lit(1))
    path = aggregate(reversed_positions, array(element_at(backpointers, -1)), step_back)
    return flatten(transform(path, unpack_ids))


class _UnigramPaths:
    """Unigram strategy: pick the edge that minimizes the path's negative log probability."""

    # Extra cost of an unknown character, relative to the least likely piece.
    _UNKNOWN_PENALTY = 10.0

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._unknown = (
            min(score for _, score in self._pieces.values()) - self._UNKNOWN_PENALTY
        )

    def piece_table(self) -> pa.Table:
        ids, scores = zip(*self._pieces.values())
        return pa.table({"piece": list(self._pieces), "id": ids, "score": scores})

    def best_links(self, edges: Column) -> Column:
        def make_state(cost: Column, pointer: Column) -> Column:
            return struct(cost.alias("cost"), pointer.cast("long").alias("link"))

        def relax(best: Column, edge: Column) -> Column:
            cost = best[edge["start"]]["cost"] - coalesce(
                edge["score"], lit(self._unknown)
            )
            state = least(
                make_state(cost, _pack_backpointer(edge, lit(0))),
                get(best, edge["end"]),
            )
            return array_append(F.slice(best, 1, edge["end"]), state)

        return aggregate(edges, array(make_state(lit(0.0), lit(0))), relax)["link"]

    def edge_chooser(self) -> Callable:
        """Return one step of `best_links` as a function: (edges, recent costs) -> (length, cost)."""
        unknown_score = self._unknown

        def choose_edge(edges: _Edges, costs: Sequence[float]) -> tuple[int, float]:
            candidates = (
                (n, costs[-n] - (row["score"] if row else unknown_score))
                for n, row in edges
            )
            return min(candidates, key=lambda candidate: candidate[1])

        return choose_edge


class _MergePaths:
    """Byte-pair encoding (BPE) strategy: pick the longest edge that the merge order allows.

    Scores only rank the merges, so summing them would give id sequences the model never saw. A
    merge applies only if its left operand is still intact when its rank is reached. That holds when
    the best edge ending at the boundary between the operands is the left operand itself, or derives
    from it through a later merge. Pieces therefore get depth-first `node` ids as children of their
    right operands, later merges first, which reduces the test to a range check on node ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def piece_table(self) -> pa.Table:
        pieces = self._vocabulary.pieces
        merges = self._vocabulary.last_merges()

        def get_score(piece: str) -> float:
            return pieces[piece][1]

        children = defaultdict(list)
        for piece in sorted(merges, key=get_score):
            children[merges[piece][1]].append(piece)
        node_ids, subtree_starts = {}, defaultdict(list)

        def assign_node_ids(piece: str) -> None:
            node_ids[piece] = len(node_ids) + 1
            for child in children[piece]:
                subtree_starts[piece].append(len(node_ids) + 1)
                assign_node_ids(child)
            subtree_starts[piece].append(len(node_ids) + 1)

        for character in sorted(set("".join(pieces))):
            assign_node_ids(character)

        def build_row(piece: str) -> dict:
            fields = {
                "piece": piece,
                "id": pieces.get(piece, [None])[0],
                "node": node_ids[piece],
            }
            if piece not in merges:
                return fields | dict.fromkeys(("left", "first", "last"))
            left = merges[piece][0]
            stop = subtree_starts[left][
                bisect_left(children[left], get_score(piece), key=get_score)
            ]
            return fields | {
                "left": len(left),
                "first": node_ids[left],
                "last": stop - 1,
            }

        return pa.Table.from_pylist([build_row(piece) for piece in node_ids])

    def best_links(self, edges: Column) -> Column:
        def relax(best: Column, edge: Column) -> Column:
            boundary_pointer = best[(edge["start"] + edge["left"]).cast("int")]
            node_id = shiftright(boundary_pointer, _FIELD_BITS).bitwiseAND(_NO_ID)
            is_valid = edge["left"].isNull() | node_id.between(
                edge["first"], edge["last"]
            )
            extended = array_append(
                best, _pack_backpointer(edge, coalesce(edge["node"], lit(0)))
            )
            return when((size(best) == edge["end"]) & is_valid, extended).otherwise(
                best
            )

        return aggregate(edges, array(lit(0).cast("long")), relax)

    def edge_chooser(self) -> Callable:
        """Return one step of `best_links` as a function: (edges, recent nodes) -> (length, node)."""

        def choose_edge(edges: _Edges, node_ids: Sequence[int]) -> tuple[int, int]:
            return next(
                (n, row["node"] if row else 0)
                for n, row in edges
                if n == 1 or row["first"] <= node_ids[row["left"] - n] <= row["last"]
            )

        return choose_edge
