"""Deduplicate logged conversations and render them as training text.

Chat logs often store a snapshot of a conversation after every reply. Training on all snapshots
would overweight the early turns, so conversations that are a prefix of another are dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    max_by,
    nvl,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from skytally.llm.execution import stage
from skytally.sources.scratch import materialize_lookup_table

_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the roles that contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the conversations kept by `deduplicate_conversations` as `text` and `loss_spans`.

    A span is a zero-based character range [`start`, `end`) covering a reply and its end-of-turn
    marker. Each conversation is one row with `part` 0, unless it exceeds `part_turns` turns. It is
    then split into parts so that no task has to hold all of it. Text is never truncated.

    Turns are numbered and compared by digest, so their text is shuffled only to assemble the
    parts. A null role is rendered as the template's `missing_role`, and null text as empty.
    """
    prefixes = _compute_prefix_hashes(turns, part_turns)
    part = floor((col("place") - 1) / part_turns).alias("part")
    turn_key = struct("conversation", "turn", "digest").alias("identity")
    overflow_turns = prefixes.select(turn_key, part).filter("part > 0")
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "digest", "role", "text")
    parts = (
        _add_turn_digests(turns)
        .withColumn("identity", turn_key)
        .join(
            materialize_lookup_table(overflow_turns, "chat-later-turns"),
            "identity",
            "left",
        )
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(turn)).alias("turns"))
    )
    retained_parts = _find_maximal_conversations(prefixes).withColumn(
        "part", explode(sequence(lit(0), part))
    )
    return parts.join(
        stage(retained_parts, "chat-kept"), ["conversation", "part"]
    ).select(
        "conversation.conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        *_render_turns(col("turns"), template),
    )


def deduplicate_conversations(turns: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Return the `conv_id`s whose roles and texts are not a prefix of a longer conversation.

    Among `n_copies` identical conversations, the lowest id is kept. Turns are ordered by `turn`,
    nulls last, with ties broken by content hash; only their relative order matters. Duplicate rows
    count once. Null is distinct from empty, and rows with a null id form a single conversation.
    """
    return _find_maximal_conversations(
        _compute_prefix_hashes(turns, block_turns)
    ).select("conversation.conv_id", "n_copies")


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Build the `text` and `loss_spans` columns from an ordered array of turns."""

    def render_header(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        return concat(lit(template.before_role), role, lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(coalesce(turn["text"], lit("")), lit(template.after_text))

    def make_accumulator(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(render_header(turn))
        end = start + length(render_body(turn))
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_loss_turn = turn["role"].isin(*template.learned_roles)
        return make_accumulator(
            end, when(is_loss_turn, updated_spans).otherwise(acc["spans"])
        )

    text = concat_ws(
        "",
        transform(turns, lambda turn: concat(render_header(turn), render_body(turn))),
    )
    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    spans = aggregate(
        turns, make_accumulator(lit(0).cast("long"), empty_spans), accumulate_spans
    )["spans"]
    return text.alias("text"), spans.alias("loss_spans")


def _compute_prefix_hashes(turns: DataFrame, block_turns: int) -> DataFrame:
    """Compute a 128-bit hash of each conversation prefix as the running XOR of its turn hashes."""
    numbered_turns = stage(
        _number_turns(_add_turn_digests(turns).drop("role", "text"), block_turns),
        "chat-turns",
    )
    turn_hashes = {name: _turn_hash(name) for name in _HASH_COLUMNS}
    return stage(
        _add_running_totals(numbered_turns, turn_hashes, bit_xor, Column.bitwiseXOR),
        "chat-prefixes",
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return each retained `conversation` with `n_copies` and its last turn's position, `place`."""
    last_turn_aggs = [
        max_by(name, "place").alias(name) for name in (*_HASH_COLUMNS, "place")
    ]
    grouped_by_hash = (
        prefixes.groupBy("conversation")
        .agg(*last_turn_aggs)
        .groupBy(*_HASH_COLUMNS, "place")
    )
    canonical_id = struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    previous_hashes = [
        col(name).bitwiseXOR(_turn_hash(name)).alias(name) for name in _HASH_COLUMNS
    ]
    proper_prefixes = prefixes.filter("place > 1").select(*previous_hashes).distinct()
    deduplicated = grouped_by_hash.agg(canonical_id, count("*").alias("n_copies"))
    return deduplicated.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )


def _turn_hash(salt: str) -> Column:
    return xxhash64(lit(salt), "place", "digest")


def _add_turn_digests(turns: DataFrame) -> DataFrame:
    digest = unhex(sha2(to_json(struct("role", "text")), 256)).substr(1, 16)
    conversation = struct("conv_id").alias("conversation")
    return turns.select(conversation, "turn", "role", "text", digest.alias("digest"))


def _number_turns(turns: DataFrame, block_turns: int) -> DataFrame:
    """Deduplicate turns and add `place`, each turn's 1-based position in its conversation."""
    block = coalesce(floor(col("turn") / block_turns), lit(2**63 - 1))
    with_block = turns.distinct().withColumn("block", block)
    return _add_running_totals(with_block, {"place": lit(1)}, F.sum, Column.__add__)


def _add_running_totals(
    turns: DataFrame,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals per conversation, computed within each block and then across blocks."""
    block_keys = ["conversation", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("turn", "digest")
    preceding_window = Window.partitionBy("conversation").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = turns.groupBy(*block_keys).agg(
        *(agg_fn(values[name]).alias(name) for name in values)
    )
    offsets = [
        nvl(agg_fn(col(name)).over(preceding_window), lit(0)).alias(name)
        for name in values
    ]
    joined = turns.join(
        block_totals.select(*block_keys, struct(*offsets).alias("carried")), block_keys
    )
    running_totals = {
        name: combine_fn(agg_fn(value).over(block_window), col("carried")[name])
        for name, value in values.items()
    }
    return joined.withColumns(running_totals).drop("carried")
