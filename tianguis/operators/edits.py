"""Edit-distance joins. Blocking keys that any two close strings must share limit the number of comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.operators.staging import stage_lookup

MAX_EDITS = 2
LONGEST_SHORT_WORD = 14


def _delete_char(text: Column, pos: Column) -> Column:
    return F.concat(F.left(text, pos - 1), F.substr(text, pos + 1))


def _deletion_positions(text: Column) -> Column:
    """Return every character position, plus one past the end, where deletion is a no-op."""
    return F.sequence(F.lit(1), F.length(text) + 1)


def one_edit_keys(text: Column) -> Column:
    """Hash the text and its single-character deletions. Strings one edit apart share at least one hash."""
    return F.array_distinct(
        F.transform(
            _deletion_positions(text), lambda pos: F.xxhash64(_delete_char(text, pos))
        )
    )


def letter_parity(text: Column) -> Column:
    """Build a bitmask of the characters that occur an odd number of times. One edit flips at most two bits."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.split(text, ""),
        one,
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def parity_allows_one_edit(left: Column, right: Column) -> Column:
    """Prefilter on two :func:`letter_parity` values to skip the edit-distance computation for most pairs."""
    return F.bit_count(left.bitwiseXOR(right)) <= 2


def _deletion_keys(words: DataFrame, word: Column) -> DataFrame:
    """Generate blocking keys by deleting up to two characters. Words within two edits share at least one."""
    after_first_deletion = _delete_char(word, F.col("_first"))
    second_positions = F.sequence(
        F.col("_first"), F.greatest(F.length(word), F.col("_first"))
    )
    return (
        words.withColumn("_first", F.explode(_deletion_positions(word)))
        .withColumn("_second", F.explode(second_positions))
        .select(
            *words.columns,
            F.xxhash64(_delete_char(after_first_deletion, F.col("_second"))).alias(
                "_key"
            )
        )
    )


def _segment_keys(words: DataFrame, word: Column, max_shift: int) -> DataFrame:
    """Generate blocking keys from thirds of a word. Two edits leave one third intact, shifted by at most two."""
    shifts = F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift)))
    length = F.length(word) + F.col("_stretch")
    start, end = (
        (length * (F.col("_third") + step) / 3).cast("int") for step in (0, 1)
    )
    segment = F.substring(word, start + F.col("_shift") + 1, end - start)
    return (
        words.withColumn("_stretch", shifts)
        .withColumn("_shift", shifts)
        .withColumn("_third", F.explode(F.lit([0, 1, 2])))
        .filter((length > LONGEST_SHORT_WORD) & (start + F.col("_shift") >= 0))
        .select(*words.columns, F.xxhash64(length, "_third", segment).alias("_key"))
    )


def join_within_two_edits(
    queries: DataFrame, query_col: str, vocabulary: DataFrame, entry_col: str
) -> DataFrame:
    """Return every pair of a query word and a vocabulary entry at most two edits apart, with ``n_edits``.

    Short words are joined on deletion keys. Their number is quadratic in the length, so long words are
    joined on an intact third instead, which is selective enough for them. Both strategies are exact.
    """
    word, entry = F.col(query_col), F.col(entry_col)
    is_short = F.length(word) <= LONGEST_SHORT_WORD
    query_keys = _deletion_keys(queries.filter(is_short), word).union(
        _segment_keys(queries.filter(~is_short), word, 0)
    )
    entry_keys = _deletion_keys(
        vocabulary.filter(F.length(entry) <= LONGEST_SHORT_WORD + MAX_EDITS), entry
    ).union(
        _segment_keys(
            vocabulary.filter(F.length(entry) > LONGEST_SHORT_WORD - MAX_EDITS),
            entry,
            MAX_EDITS,
        )
    )
    return (
        entry_keys.join(stage_lookup(query_keys.distinct()), "_key")
        .select(
            *queries.columns,
            *vocabulary.columns,
            F.levenshtein(word, entry, MAX_EDITS).alias("n_edits")
        )
        .filter(F.col("n_edits") >= 0)
        .distinct()
    )
