"""Deterministic stratified sampling for field surveys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.staging import stage_lookup, stage
from tianguis.plans.common import establishments

_LEADING_HEX_DIGITS = 13


def stratified_sample(directory: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Sample one in ``sampling_interval`` establishments per state and sector, rounded up, with weights.

    Selects the rows whose ids have the lowest SHA-256 digests. To avoid sorting a whole stratum of
    n rows, digests are counted in about sqrt(n) range buckets, and only the buckets needed to fill
    the quota are ranked, each in its own window partition.
    """
    population = stage(
        establishments(
            directory, F.struct("cve_ent", fields.sector_code()).alias("stratum")
        )
    ).frame
    strata = population.groupBy("stratum").agg(
        F.count("*").alias("n"), F.ceil(F.count("*") / sampling_interval).alias("quota")
    )
    hash_fraction = (
        F.conv(F.left("digest", F.lit(_LEADING_HEX_DIGITS)), 16, 10).cast("double")
        / 16**_LEADING_HEX_DIGITS
    )
    bucketed = (
        population.join(stage_lookup(strata), "stratum")
        .withColumn("digest", F.sha2(F.col("estab_id").cast("string"), 256))
        .withColumn("range", F.floor(hash_fraction * F.sqrt("n")))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("range")
    ) - F.col("count")
    selected_buckets = (
        bucketed.groupBy("stratum", "quota", "range")
        .count()
        .withColumn("before", bucket_offset)
        .filter(F.col("before") < F.col("quota"))
        .select("stratum", "range", "before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "range").orderBy("digest")
    )
    return (
        bucketed.join(stage_lookup(selected_buckets), ["stratum", "range"])
        .withColumn("place", F.col("before") + rank_in_bucket)
        .filter(F.col("place") <= F.col("quota"))
        .select("estab_id", "stratum.*", (F.col("n") / F.col("quota")).alias("weight"))
    )
