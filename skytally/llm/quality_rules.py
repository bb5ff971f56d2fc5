"""Quality rules with adaptive thresholds per language and source, in native Spark expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skytally.llm import quantile_sketch
from skytally.llm.corpus import (
    WORD_PATTERN,
    select_with_key,
    text_or_empty,
    replace_key_with_doc_id,
    exclude_keys,
)
from skytally.llm.execution import stage
from skytally.sources.scratch import materialize_lookup_table

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Base check: shorter or more repetitive texts fail regardless of language and source.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """An interquartile range (IQR) outlier check on a ratio of two counts among similar documents.

    `least_spread` is a lower bound on the IQR. Without it, a single symbol would reject a
    document in a group where most documents have none.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return try_divide(self.count, self.per)

    def broken(self, quartiles: Column, reach: float) -> Column:
        margin = reach * greatest(
            quartiles["q3"] - quartiles["q1"], lit(self.least_spread)
        )
        too_high = self.ratio() > quartiles["q3"] + margin
        return (
            too_high | (self.ratio() < quartiles["q1"] - margin)
            if self.two_sided
            else too_high
        )


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    reach: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return one row per input row with its text stats, `base_failed`, `kept` and `broken_rules`.

    A rule is violated when its ratio is more than `reach` IQRs outside the quartiles for the
    document's language and source. Quartiles are estimated from sketches of all documents that pass
    the base check. A source with fewer than `min_group_size` such documents falls back to its
    language's merged sketch, and a language with too few falls back to the corpus-wide sketch. No
    fixed fraction is dropped, so a clean source loses no rows.

    A null text has no words and fails like an empty one. A null language or source forms its own
    group. A value exactly on a threshold passes. Duplicate rows are all counted and get the same
    result. Long texts are processed in full, in O(n log n) time.
    """
    return replace_key_with_doc_id(
        _apply_rules(documents, rules, reach, min_group_size)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    reach: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    results = _apply_rules(documents, rules, reach, min_group_size)
    return exclude_keys(documents, results.filter(~col("kept")))


def _apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    reach: float,
    min_group_size: int,
) -> DataFrame:
    stats = stage(_compute_text_stats(documents), "quality-counts")
    quartiles = _compute_quartiles(
        stats.filter(~col("base_failed")), rules, min_group_size
    )
    rule_checks = [
        when(rule.broken(try_element_at("usual", lit(rule.name)), reach), rule.name)
        for rule in rules
    ]
    violations = array_compact(array(*rule_checks))
    return (
        stats.join(
            materialize_lookup_table(quartiles, "quality-quartiles"),
            ["lang", "source"],
            "left",
        )
        .withColumn("kept", ~col("base_failed") & (size(violations) == 0))
        .withColumn("broken_rules", violations)
        .drop("lang", "source", "usual")
    )


def _compute_text_stats(documents: DataFrame) -> DataFrame:
    """Compute per-document counts, wrapping language and source in structs for null-safe joins."""
    text = text_or_empty()
    tokenized = select_with_key(
        documents,
        struct("lang").alias("lang"),
        struct("source").alias("source"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    stats = tokenized.select(
        "key",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    is_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return stats.withColumn("base_failed", is_short | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting numbers is far cheaper than sorting strings, so each n-gram is first packed into a long:
    its hash in the high 32 bits and its start index in the low 32. Only n-grams with a duplicate
    hash are then compared by their text.
    """

    def pack_ngram(start: Column) -> Column:
        digest = xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return shiftleft(digest, 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return struct(ngram.alias("window"), start.alias("start"))

    packed_ngrams = transform(sequence(lit(0), size(words) - WINDOW_WORDS), pack_ngram)
    candidates = _filter_duplicate_items(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    starts = _filter_duplicate_items(
        transform(candidates, unpack_ngram), lambda x: x["window"]
    )["start"]
    covered = flatten(transform(starts, lambda i: sequence(i, i + WINDOW_WORDS - 1)))
    return when(size(words) > WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    # Bind the array to a lambda argument so that it is sorted once rather than once per item.
    return transform(array(sort_array(items)), keep_adjacent_duplicates)[0]


def _compute_quartiles(
    stats: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Return a `usual` map from rule name to applicable quartiles for each language and source."""
    ratios = [
        struct(lit(r.name).alias("rule"), r.ratio().alias("value")) for r in rules
    ]
    values = stats.select("lang", "source", inline(array(*ratios)))
    sketches = stage(
        quantile_sketch.sketch(values, ["rule", "lang", "source"]), "quality-sketches"
    )

    def roll_up(name: str, group_cols: list[str], min_count: int) -> DataFrame:
        merged = quantile_sketch.merge(sketches, group_cols)
        quartiles = quantile_sketch.estimate_quantiles(
            merged, group_cols, {"q1": 0.25, "q3": 0.75}
        )
        return quartiles.select(
            *group_cols,
            when(col("weight") >= min_count, struct("q1", "q3")).alias(name)
        )

    entry = struct("rule", coalesce("of_source", "of_language", "of_corpus"))
    return (
        roll_up("of_source", ["rule", "lang", "source"], min_group_size)
        .join(
            roll_up("of_language", ["rule", "lang"], min_group_size), ["rule", "lang"]
        )
        .join(broadcast(roll_up("of_corpus", ["rule"], 0)), "rule")
        .groupBy("lang", "source")
        .agg(map_from_entries(collect_list(entry)).alias("usual"))
    )
