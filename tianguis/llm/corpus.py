"""Corpus table readers, document keys, and helpers for selecting training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_key", "version"]


@dataclass(frozen=True)
class Corpus:
    """Lazy scans of ``<name>.parquet`` with explicit schemas, so that opening a table triggers no Spark job."""

    spark: SparkSession
    data_dir: str

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Training documents."""
        return self._scan(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) annotator labels for a subset of the documents."""
        return self._scan("labels", "doc_id long, quality int, toxic int")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items, which must be excluded from the training data."""
        return self._scan("benchmark", "item_id long, text string")

    @property
    def embeddings(self) -> DataFrame:
        """One vector per row. Single or double precision is inferred from the files."""
        return self.spark.read.parquet(f"{self.data_dir}/embeddings.parquet")

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self._scan("pages", "page_id long, url string, html string")

    @property
    def conversations(self) -> DataFrame:
        """Chats, with one row per turn."""
        return self._scan(
            "conversations", "conv_id long, turn long, role string, text string"
        )


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: the id and a hash of the text, to allow for null or duplicate ids.

    Both are non-nullable, which keeps the planner from hashing every text again in a join's null filter.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_key"),
        F.xxhash64("text").alias("version"),
    ]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, one of ``n_folds`` deterministic folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null ids, invalid labels and ids with conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic pseudo-random sample of at most ``max_rows`` rows.

    Rows are pre-filtered by hash, so that each task does not send ``max_rows`` rows to the final limit.
    """
    row_hash = F.xxhash64(*df.columns)
    modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(max_rows)
    )
