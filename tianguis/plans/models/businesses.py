"""Establishment-level models that predict activity, size and closure risk."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.text import is_blank, words
from tianguis.operators.joins import join_lookup
from tianguis.operators.ranking import weighted_mode, first_per_group
from tianguis.operators.staging import stage
from tianguis.plans.common import establishments, filter_with_activity
from tianguis.sources.updates import get_latest_updates, is_closure

HOLDOUT_MODULUS = 5
LARGE_BUSINESS_MIN_STAFF = 11

# Pseudocount added to each word's total, to down-weight words seen only once or twice.
WORD_CONFIDENCE_SMOOTHING = 2
NUM_HASHED_FEATURES = 1 << 13
# Ridge (L2) penalty, in training rows: shrinks the weights of features with little support.
PRIOR_ROWS = 4.0


def _is_holdout() -> Column:
    return (F.col("estab_id") % HOLDOUT_MODULUS == 0).alias("held_out")


def classify_activities(directory: DataFrame) -> DataFrame:
    """Predict each named establishment's activity (``predicted_act``) from the most predictive word in its name.

    This is a decision list (Yarowsky, 1994). Each word maps to its most frequent activity in the
    training rows, with a smoothed precision. The model is applied as a join, so the vocabulary
    can be of any size. A name with no known word falls back to the most frequent activity.
    """
    named = directory.filter(~is_blank("nom_estab"))
    names = stage(establishments(named, _is_holdout(), "codigo_act", "nom_estab")).frame
    exploded_words = F.explode_outer(F.array_distinct(words("nom_estab")))
    training = filter_with_activity(names).filter(~F.col("held_out"))
    rules = (
        training.withColumn("word", exploded_words)
        .groupBy("word", "codigo_act")
        .count()
        .groupBy("word")
        .agg(
            weighted_mode("codigo_act", "count").alias("meaning"),
            (F.max("count") / (F.sum("count") + WORD_CONFIDENCE_SMOOTHING)).alias(
                "precision"
            ),
        )
    )
    fallback = (
        training.groupBy("codigo_act")
        .count()
        .agg(weighted_mode("codigo_act", "count"))
        .scalar()
    )
    candidates = join_lookup(
        names.withColumn("word", exploded_words), stage(rules), ["word"], "left"
    )
    return first_per_group(
        candidates, ["estab_id"], [F.desc("precision"), "meaning"]
    ).select(
        "estab_id",
        "held_out",
        "codigo_act",
        F.coalesce("meaning", fallback).alias("predicted_act"),
    )


def _fit_and_score(
    df: DataFrame, feature_cols: list[str], label_col: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression of ``label_col`` on string ``feature_cols`` and add its probability to every row.

    Rows with the same features and label are aggregated into one weighted example, so training
    iterates over the distinct combinations rather than the whole directory.
    """
    df = stage(df.fillna("", feature_cols)).frame
    examples = stage(
        df.filter(~F.col("held_out") & F.col(label_col).isNotNull())
        .groupBy(*feature_cols, F.col(label_col).cast("double").alias("label"))
        .count(),
        n_training=F.sum("count"),
        rate=F.try_divide(F.sum(F.col("label") * F.col("count")), F.sum("count")),
    )
    positive_rate = examples.facts["rate"]
    if positive_rate in (None, 0.0, 1.0):
        return df.withColumn(
            output_col, F.lit(0.5 if positive_rate is None else positive_rate)
        ).drop(*feature_cols)

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    penalty = PRIOR_ROWS / examples.facts["n_training"]
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-4
    )
    scored = estimator.fit(hasher.transform(examples.frame)).transform(
        hasher.transform(df)
    )
    return scored.select(
        *df.drop(*feature_cols).columns,
        vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def _formality_feature() -> Column:
    """Build a categorical feature indicating which of the legal owner and e-mail fields are populated."""
    indicators = F.when(~is_blank("raz_social"), "owner"), F.when(
        ~is_blank("correoelec"), "email"
    )
    return F.concat_ws(" ", *indicators).alias("formality")


def predict_large_businesses(directory: DataFrame) -> DataFrame:
    """Predict the probability ``p_large`` that each establishment has more than ten staff.

    The features are activity, sector, and whether the business lists a legal owner and an e-mail.
    """
    large_bands = [
        band
        for band, (min_staff, _) in fields.STAFF_BANDS.items()
        if min_staff >= LARGE_BUSINESS_MIN_STAFF
    ]
    band = F.col("per_ocu")
    is_large = F.when(band.isin(*fields.STAFF_BANDS), band.isin(large_bands)).alias(
        "is_large"
    )
    dataset = establishments(
        directory,
        _is_holdout(),
        is_large,
        "codigo_act",
        fields.sector_code(),
        _formality_feature(),
    )
    return _fit_and_score(
        dataset, ["codigo_act", "sector", "formality"], "is_large", "p_large"
    )


def predict_closure(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """Predict each establishment's closure ``risk`` from its size, age, activity, sector and formality.

    The updates only supply the label: whether the establishment's latest update is a closure.
    """
    features = {
        "band": F.col("per_ocu"),
        "year": fields.registration_year().cast("string"),
        "codigo_act": F.col("codigo_act"),
        "sector": fields.sector_code(),
        "formality": _formality_feature(),
    }
    closures = (
        get_latest_updates(updates)
        .filter(is_closure())
        .select("estab_id", F.lit(True).alias("closed"))
    )
    dataset = (
        establishments(
            directory,
            _is_holdout(),
            *(column.alias(name) for name, column in features.items())
        )
        .join(closures, "estab_id", "left")
        .fillna(False, ["closed"])
    )
    return _fit_and_score(dataset, list(features), "closed", "risk")
