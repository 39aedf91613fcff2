"""Column expressions that parse and normalize the raw fields of a directory record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tianguis.functions.text import parse_code, empty_to_null, fold_case_and_accents

# Minimum and maximum headcount for each staff band in the directory; the last has no upper bound.
STAFF_BANDS = {
    "0 a 5 personas": (0, 5),
    "6 a 10 personas": (6, 10),
    "11 a 30 personas": (11, 30),
    "31 a 50 personas": (31, 50),
    "51 a 100 personas": (51, 100),
    "101 a 250 personas": (101, 250),
    "251 y más personas": (251, None),
}

# Recreation (71), and accommodation and food services (72).
LEISURE_SECTORS = ("71", "72")


def postal_code() -> Column:
    """Parse the postal code as an integer; return null for 'S/N' and other invalid values."""
    return parse_code("cod_postal").alias("postal_code")


def normalized_owner() -> Column:
    """Return the trimmed, uppercased legal owner, or null if it is blank."""
    return F.upper(empty_to_null(F.trim("raz_social"))).alias("owner")


def normalized_name() -> Column:
    """Return the trimmed, uppercased name without accents, or null if the result is empty."""
    return empty_to_null(F.trim(fold_case_and_accents("nom_estab"))).alias("name")


def sector_code() -> Column:
    """Return the first two characters of the activity code."""
    return F.substring("codigo_act", 1, 2).alias("sector")


def is_leisure() -> Column:
    """Check whether the record is in a leisure sector, using prefix filters to allow Parquet predicate pushdown."""
    is_recreation, is_hospitality = (
        F.col("codigo_act").startswith(code) for code in LEISURE_SECTORS
    )
    return is_recreation | is_hospitality


def registration_year() -> Column:
    """Return the registration year, or null unless the value is formatted exactly as yyyy-MM."""
    is_valid_month = F.col("fecha_alta").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
    return F.when(
        is_valid_month, F.substring("fecha_alta", 1, 4).try_cast("int")
    ).alias("year")


def normalized_email() -> Column:
    """Return the trimmed, lowercased email if it has no inner spaces and one '@' with text on both sides, else null."""
    address = F.trim("correoelec")
    return F.when(address.rlike(r"\A[^ @]++@[^ @]++\z"), F.lower(address)).alias(
        "email"
    )
