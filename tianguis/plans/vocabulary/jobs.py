"""Vocabulary jobs. Each takes a SparkSession and an input data folder; ``out`` is the output path."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.operators.staging import unique_output_path
from tianguis.plans.vocabulary import names, words
from tianguis.sources.published import publish
from tianguis.sources.tables import Tables


def name_word_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish an index of the words in business names, each with its most common activity."""
    return publish(
        words.build_word_index(Tables(spark, data_dir).directory),
        out or unique_output_path(spark, "word-index"),
    )


def suggest_term_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling from the directory for each searched word that appears in no business name."""
    tables = Tables(spark, data_dir)
    return words.suggest_spellings(tables.directory, tables.log)


def related_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words associated with the same activity as the searched words, for query expansion."""
    tables = Tables(spark, data_dir)
    return words.find_related_words(tables.directory, tables.log)


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names shared by roughly 0.1% of businesses or more."""
    return names.find_frequent_names(Tables(spark, data_dir).directory)
