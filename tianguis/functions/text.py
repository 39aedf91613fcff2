"""Parse and normalize user-entered text. Unparseable input returns null and never raises, even in ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase Spanish letters with diacritics, and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
UNACCENTED_LETTERS = "AEIOUUN"
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def parse_code(text: Column | str) -> Column:
    """Parse 1 to 9 digits as an integer, so that '01000' and '1000 ' are the same code."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[0-9]{1,9}\z"), trimmed.try_cast("int"))


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal such as '-2.5'; return null for formats such as '7,5', '1e3' and 'NaN'."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"), trimmed.try_cast("double")
    )


def map_values(text: Column | str, mapping: Mapping[str, str | int | None]) -> Column:
    """Look up the text in a small static mapping; return null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), text
    )


def fold_case_and_accents(text: Column | str) -> Column:
    """Uppercase the text and strip accents, whether precomposed or written as combining marks."""
    return F.translate(
        F.upper(text), ACCENTED_LETTERS + COMBINING_MARKS, UNACCENTED_LETTERS
    )


def words(text: Column | str) -> Column:
    """Return the alphanumeric tokens in order, after case and accent folding."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit("[A-Z0-9]+"), 0)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes once as UTF-8; return null if they are not valid UTF-8.

    This follows URL path decoding: a '+' and any '%' that does not start an escape are left unchanged.
    """
    escaped = F.replace(
        F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    # The decoder replaces invalid bytes with U+FFFD, so mask any U+FFFD already in the input before checking.
    masked = F.regexp_replace(escaped, "(?i)%EF%BF%BD|\ufffd", "?")
    return F.when(
        ~F.try_url_decode(masked).contains("\ufffd"), F.try_url_decode(escaped)
    )
