"""Vocabulary analysis of business names: word index, spelling suggestions and related words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.text import words
from tianguis.operators.edits import join_within_two_edits
from tianguis.operators.joins import join_lookup
from tianguis.operators.ranking import (
    weighted_mode,
    weighted_mode_count,
    first_per_group,
    top_k,
)
from tianguis.operators.staging import repartition_across_cores, stage
from tianguis.plans.common import establishments, filter_with_activity
from tianguis.plans.search.log import parse_search_calls

# Smoothing term added to each candidate's total user count, so that rare words score lower.
USER_COUNT_SMOOTHING = 30


def _explode_distinct_words(text_col: str) -> Column:
    return F.explode(F.array_distinct(words(text_col))).alias("word")


def _tokenize_names(directory: DataFrame, *columns: str) -> DataFrame:
    named = directory.filter(F.col("nom_estab").isNotNull())
    return establishments(named, "nom_estab", *columns).select(
        _explode_distinct_words("nom_estab"), *columns
    )


def _count_searched_words(log: DataFrame) -> DataFrame:
    searched_words = parse_search_calls(log).select(
        _explode_distinct_words("actividad_to_search")
    )
    return searched_words.groupBy("word").agg(F.count("*").alias("n_searches"))


def build_word_index(directory: DataFrame) -> DataFrame:
    """Return each word's establishment count, state count and most frequent activity."""
    return (
        _tokenize_names(directory, "cve_ent", "codigo_act")
        .groupingSets(
            [["word", "cve_ent"], ["word", "codigo_act"]],
            "word",
            "cve_ent",
            "codigo_act",
        )
        .count()
        .groupBy("word")
        .agg(
            F.sum(F.when(F.col("cve_ent").isNotNull(), F.col("count"))).alias(
                "n_establishments"
            ),
            F.count("cve_ent").alias("n_states"),
            weighted_mode("codigo_act", "count").alias("top_activity"),
            weighted_mode_count("codigo_act", "count").alias("top_count"),
        )
    )


def suggest_spellings(directory: DataFrame, log: DataFrame) -> DataFrame:
    """Suggest the closest known word for each out-of-vocabulary search word, breaking ties by frequency."""
    known_words = stage(_tokenize_names(directory).groupBy("word").count()).frame
    unknown_words = stage(
        _count_searched_words(log).join(known_words, "word", "left_anti")
    ).frame
    vocabulary = repartition_across_cores(known_words, "word").withColumnRenamed(
        "word", "suggestion"
    )
    candidates = join_within_two_edits(
        unknown_words.select("word"), "word", vocabulary, "suggestion"
    )
    best_matches = first_per_group(
        candidates, ["word"], ["n_edits", F.desc("count"), "suggestion"]
    )
    return unknown_words.join(best_matches, "word", "left").select(
        "word", "n_searches", "suggestion", "n_edits"
    )


def _get_dominant_activity_per_word(directory: DataFrame) -> DataFrame:
    """Return each word's most common activity by user, with the user counts in that activity and overall.

    A user is the owner, falling back to the business name, so a chain counts once regardless of its outlet count.
    """
    user = F.coalesce(fields.normalized_owner(), fields.normalized_name()).alias("user")
    usage = (
        filter_with_activity(directory)
        .select(_explode_distinct_words("nom_estab"), "codigo_act", user)
        .distinct()
    )
    return (
        usage.groupBy("word", "codigo_act")
        .count()
        .groupBy("word")
        .agg(
            weighted_mode("codigo_act", "count").alias("codigo_act"),
            F.max("count").alias("n_in_trade"),
            F.sum("count").alias("n_users"),
        )
    )


def find_related_words(directory: DataFrame, log: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` words from the same activity per searched word, or one status row if there are none.

    Synonyms rarely co-occur in a name, but they do occur in the same activity. Words are therefore ranked
    once per activity, by the share of their users in that activity, which avoids pairwise comparisons.
    ``similarity`` is that share times the searched word's share. ``status`` is 'ok', 'ambiguous' (most
    users of the searched word are in other activities), 'no_other_word' or 'not_in_names'.
    """
    dominant_activities = stage(_get_dominant_activity_per_word(directory)).frame
    candidates = dominant_activities.select(
        "codigo_act",
        F.col("word").alias("related_word"),
        (F.col("n_in_trade") / (F.col("n_users") + USER_COUNT_SMOOTHING)).alias("fit"),
        "n_users",
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", "related_word", "fit", "n_users"))
    ).alias("best")
    top_words = (
        top_k(candidates, ["codigo_act"], [F.desc("fit"), "related_word"], k + 1)
        .groupBy("codigo_act")
        .agg(ranked)
    )

    shares = dominant_activities.select(
        "word", "codigo_act", (F.col("n_in_trade") / F.col("n_users")).alias("share")
    )
    searched_words = stage(
        _count_searched_words(log).join(shares, "word", "left")
    ).frame
    related_words = F.slice(
        F.filter("best", lambda candidate: candidate["related_word"] != F.col("word")),
        1,
        k,
    )
    status = (
        F.when(F.col("codigo_act").isNull(), "not_in_names")
        .when(F.col("other").isNull(), "no_other_word")
        .when(F.col("share") < 0.5, "ambiguous")
        .otherwise("ok")
    )
    return (
        join_lookup(searched_words, stage(top_words), ["codigo_act"], "left")
        .select("*", F.posexplode_outer(related_words).alias("place", "other"))
        .select(
            "word",
            "n_searches",
            status.alias("status"),
            (F.col("place") + 1).alias("related_rank"),
            "other.related_word",
            (F.col("share") * F.col("other.fit")).alias("similarity"),
            "codigo_act",
            "other.n_users",
        )
    )
