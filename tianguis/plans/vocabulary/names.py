"""Find frequent business names in the directory, such as brands and generic names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.staging import stage, with_computed
from tianguis.plans.common import count_establishments

BUCKETS_PER_FREQUENT_NAME = 32


def find_frequent_names(directory: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all names used by at least one in ``one_in`` named establishments, and none at or below half that rate.

    To avoid shuffling the many rare names, rows are first counted in a fixed number of hash buckets,
    which can only overestimate a name's count. Only names in buckets that reach the threshold are counted
    exactly. The threshold lies between the two bounds, with a margin well above the error of the estimated total.
    """
    named_rows = with_computed(directory, name=fields.normalized_name()).filter(
        F.col("name").isNotNull()
    )
    threshold = (
        0.7
        * named_rows.agg(F.approx_count_distinct("estab_id", 0.04)).first()[0]
        / one_in
    )
    bucketed = named_rows.withColumn(
        "bucket", F.pmod(F.xxhash64("name"), F.lit(BUCKETS_PER_FREQUENT_NAME * one_in))
    )
    frequent_buckets = stage(
        bucketed.groupBy("bucket").count().filter(F.col("count") >= threshold)
    )
    return (
        count_establishments(
            bucketed.join(frequent_buckets.broadcast_if_small(), "bucket", "left_semi"),
            "name",
        )
        .filter(F.col("n_establishments") >= threshold)
        .withColumnRenamed("n_establishments", "approx_count")
    )
