"""Multi-pattern substring matching: find the search terms in each text without a cross join.

Each term is indexed by an anchor: a prefix of its longest literal segment, truncated to a power-of-two
length. Each text is exploded into its substrings of those few widths. An equi-join on the anchor leaves
a few candidates per text, and each is then verified against the full term.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import fold_case_and_accents
from tianguis.operators.joins import salted_join
from tianguis.operators.staging import Staged, stage, with_computed

# Maximum size, in 64-bit words, of the anchor Bloom filter used to prefilter substrings.
MAX_BLOOM_WORDS = 1 << 21


@dataclass(frozen=True)
class MatchRule:
    """How terms and texts are normalized, and whether % and _ in a term are wildcards."""

    normalize: Callable[[Column | str], Column]
    wildcards: bool

    def literal_part(self, term: Column) -> Column:
        """Return the longest literal segment of a normalized term, which every matching text must contain."""
        if not self.wildcards:
            return term
        segments = F.transform(
            F.split(term, "[%_]"),
            lambda part: F.struct(F.length(part), part.alias("text")),
        )
        return F.array_max(segments)["text"]

    def pattern(self, term: Column) -> Column:
        """Convert a normalized term with wildcards to a regular expression; null if it has no wildcards.

        Each segment between two % is matched at its first occurrence by an atomic group, so no
        term can cause catastrophic backtracking. A backslash is treated as a literal character.
        """
        if not self.wildcards:
            return F.lit(None).cast("string")
        escaped = F.regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
        regex_body = F.replace(
            F.replace(escaped, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
        )
        return F.when(
            term.rlike("[%_]"), F.concat(F.lit(r"(?s)\A(?>.*?"), regex_body, F.lit(")"))
        )


WILDCARD = MatchRule(F.upper, wildcards=True)
LITERAL = MatchRule(F.upper, wildcards=False)
ACCENT_INSENSITIVE = MatchRule(fold_case_and_accents, wildcards=False)


def matches(text: Column, term: Column, pattern: Column) -> Column:
    """Check whether a normalized text contains a normalized term, given the term's pattern."""
    return F.when(pattern.isNull(), text.contains(term)).otherwise(
        F.rlike(text, pattern)
    )


def _with_windows(df: DataFrame, text_col: str, widths: Collection[int]) -> DataFrame:
    """Explode ``text_col`` into sliding windows of the given widths, as start position ``_at`` and ``_width``."""
    last_start = F.when(F.col("_width") == 0, 1).otherwise(
        F.length(text_col) - F.col("_width") + 1
    )
    return df.withColumn(
        "_width", F.explode(F.lit(sorted(widths)).cast("array<int>"))
    ).withColumn(
        "_at", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )


def _window_substring(text_col: str) -> Column:
    return F.substring(text_col, F.col("_at"), F.col("_width"))


def with_substrings(
    df: DataFrame, text_col: str, widths: Collection[int], output_col: str
) -> DataFrame:
    """Emit one row per distinct substring of the given widths, turning "text contains key" into an equi-join."""
    return (
        _with_windows(df, text_col, widths)
        .filter(F.position(_window_substring(text_col), text_col) == F.col("_at"))
        .select(*df.columns, _window_substring(text_col).alias(output_col))
    )


def _substring_hashes(texts: DataFrame, text_col: str, anchors: Staged) -> DataFrame:
    windows = _with_windows(
        with_computed(texts, _bytes=F.col(text_col).cast("binary")),
        "_bytes",
        anchors.facts["widths"],
    )
    return windows.withColumn("_anchor", F.hash(_window_substring("_bytes"))).drop(
        "_bytes"
    )


def _apply_bloom_filter(substrings: DataFrame, anchors: Staged) -> DataFrame:
    """Drop most non-anchor substrings, using a Bloom filter whose size is capped regardless of the anchor count."""
    word_index = F.pmod(
        F.shiftright("_anchor", 6), F.lit(min(MAX_BLOOM_WORDS, 4 * anchors.n_rows + 1))
    ).alias("_word")
    bit_mask = F.expr("shiftleft(1L, _anchor & 63)")
    bloom_filter = anchors.frame.groupBy(word_index).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = substrings.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(bit_mask.bitwiseAND(F.col("_bits")) != 0).select(
        *substrings.columns
    )


def _verify_matches(candidates: DataFrame, text_col: str) -> DataFrame:
    """Verify candidates against the full term. Only the first occurrence is kept, so no deduplication is needed."""
    literal = F.col("_literal")
    first_byte_pos = (
        F.octet_length(F.left(text_col, F.position(literal, text_col) - 1)) + 1
    )
    first_occurrences = candidates.filter(
        F.col(text_col).contains(literal) & (F.col("_at") == first_byte_pos)
    )
    return first_occurrences.filter(
        F.col("_pattern").isNull() | F.rlike(text_col, "_pattern")
    )


def texts_containing(
    texts: DataFrame, text_col: str, terms: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return each row of ``texts`` once per distinct term (column ``needle``) that its ``text_col`` contains.

    Both columns must already be normalized by the rule. Anchors are hashes of UTF-8 bytes: slicing
    bytes and probing integers is about ten times as fast as doing either with characters.

    If the terms are small enough to broadcast, the substrings are never shuffled. Otherwise each
    distinct text is matched once, and only the substrings that pass a Bloom filter are shuffled.
    """
    term, literal = F.col("needle"), F.col("_literal")
    n_bytes = F.octet_length(literal)
    anchors = stage(
        with_computed(terms.select(term).distinct(), _literal=rule.literal_part(term))
        .withColumn(
            "_width",
            F.least(F.pow(2, F.length(F.bin(n_bytes)) - 1).cast("int"), n_bytes),
        )
        .withColumn("_anchor", F.hash(F.left(literal.cast("binary"), "_width")))
        .withColumn("_pattern", rule.pattern(term)),
        widths=F.collect_set("_width"),
        some_literal=F.max(literal),
    )
    if anchors.n_rows == 1:
        texts = texts.filter(F.col(text_col).contains(anchors.facts["some_literal"]))
    join_keys = ["_anchor", "_width"]
    if anchors.is_small():
        candidates = _substring_hashes(texts, text_col, anchors).join(
            F.broadcast(anchors.frame), join_keys
        )
        return _verify_matches(candidates, text_col).select(*texts.columns, term)

    substrings = stage(
        _apply_bloom_filter(
            _substring_hashes(texts.select(text_col).distinct(), text_col, anchors),
            anchors,
        )
    ).frame
    matched = _verify_matches(
        salted_join(substrings, anchors.frame, join_keys), text_col
    ).select(text_col, term)
    return salted_join(texts, matched, [text_col]).select(*texts.columns, term)
