"""Parse and validate the directory's bulk CSV download, and convert valid lines to typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.geometry import to_wkb
from tianguis.functions.lambert import project_in_country
from tianguis.functions.text import parse_code, parse_number, empty_to_null, is_blank
from tianguis.operators.ranking import first_per_group
from tianguis.operators.staging import with_computed
from tianguis.sources.exports import CSV_DIALECT
from tianguis.sources.schemas import RECORD_FIELDS

REJECTION_REASONS = ("malformed", "bad_id", "bad_state")
STATE_CODE_RANGE = (1, 32)

LINE_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS)

# Spark's CSV reader silently repairs stray quotes, so quoting is validated separately.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(RECORD_FIELDS) - 1}}}\z"
)


def parse_lines(download: DataFrame) -> DataFrame:
    """Parse each line into string ``fields``, and set ``problem`` if the line is not a valid record."""
    line, fields = F.col("raw_line"), F.col("fields")
    parsed = F.when(
        line.rlike(_CSV_LINE_PATTERN), F.from_csv(line, LINE_SCHEMA, CSV_DIALECT)
    )
    problem = (
        F.when(is_blank(line), "blank")
        .when(line.rlike("\\A\ufeff?estab_id,"), "header")
        .when(fields.isNull(), "malformed")
        .when(~line.rlike(r'\A("?)[0-9]{1,18}\1,'), "bad_id")
        .when(
            ~F.coalesce(
                parse_code(fields["cve_ent"]).between(*STATE_CODE_RANGE), F.lit(False)
            ),
            "bad_state",
        )
    )
    return with_computed(download, fields=parsed).withColumn("problem", problem)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the ``reason``. Blank lines and headers are excluded."""
    rejected = parsed_lines.filter(F.col("problem").isin(*REJECTION_REASONS))
    return rejected.drop("fields").withColumnRenamed("problem", "reason")


def _parse_field(name: str) -> Column:
    parsers = {
        "estab_id": lambda text: text.try_cast("long"),
        "cve_ent": parse_code,
        "cve_mun": parse_code,
        "latitud": parse_number,
        "longitud": parse_number,
    }
    return parsers.get(name, empty_to_null)(F.col("fields")[name]).alias(name)


def build_directory_records(parsed_lines: DataFrame) -> DataFrame:
    """Build directory records from the last valid line per id, adding a projected point geometry."""
    valid_lines = parsed_lines.filter(F.col("problem").isNull()).select(
        "line_id", *map(_parse_field, RECORD_FIELDS)
    )
    latest = first_per_group(valid_lines, ["estab_id"], [F.desc("line_id")])
    x, y = project_in_country(F.col("latitud"), F.col("longitud"))
    projected = with_computed(latest, x=x, y=y)
    return projected.select(
        *RECORD_FIELDS, to_wkb(F.col("x"), F.col("y")).alias("geometry")
    )


def with_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, plus ``estab_id`` for 'loaded' lines, and drop the line text."""
    valid_lines = parsed_lines.filter(F.col("problem").isNull())
    last_lines = valid_lines.groupBy(_parse_field("estab_id")).agg(
        F.max("line_id").alias("line_id")
    )
    outcome = F.coalesce(
        "problem", F.when(F.col("estab_id").isNull(), "superseded").otherwise("loaded")
    )
    joined = parsed_lines.drop("raw_line", "fields").join(last_lines, "line_id", "left")
    return joined.withColumn("outcome", outcome).drop("problem")


def count_line_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Count the lines in each file that were loaded, superseded, skipped or rejected."""
    by_outcome = with_outcomes(parsed_lines).groupBy("file_name", "outcome")
    return by_outcome.agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
