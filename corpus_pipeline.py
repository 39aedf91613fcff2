"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUT

Each stage reads the previous stage's Parquet output. All stages except the last preserve the
document schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.llm.corpus import Corpus
from tianguis.llm.decontamination import drop_contaminated
from tianguis.llm.jaccard_join import drop_near_duplicates
from tianguis.llm.jobs import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    toxicity_labels,
)
from tianguis.llm.packing import pack_documents
from tianguis.llm.repeats import remove_repeats
from tianguis.llm.tokens import read_tokenizer
from tianguis.llm.toxicity import drop_toxic, fit_toxicity
from tianguis.operators.staging import unique_output_path
from tianguis.session import build_session
from tianguis.sources.exports import get_current_export_path, create_export

# A repeated passage is removed if it meets either threshold: 51 short words can take as few as 101 bytes.
MIN_REPEAT_BYTES = 200
MIN_REPEAT_WORDS = 51


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop toxic documents. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, toxicity_labels(Corpus(spark, data_dir))),
        TOXICITY_THRESHOLD,
    )


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 on five-word shingles, keeping the lowest ID per cluster.

    Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and recompute ``n_chars``. Preserves all rows and null texts."""
    cleaned_df = remove_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, data_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their IDs.

    A null or empty text becomes a single end-of-document token.
    """
    return pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID, capacity=2048
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", merge_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Outputs are written under ``out``, or under ``spark.checkpoint.dir`` by default. Rerunning with the
    same ``out`` and input data resumes after the last completed stage.
    """
    out = out or unique_output_path(spark, "corpus")
    docs = Corpus(spark, data_dir).documents
    for stage_name, stage_fn in STAGES:
        path = get_current_export_path(spark, f"{out}/{stage_name}")
        if path is None:
            with create_export(spark, f"{out}/{stage_name}") as path:
                stage_fn(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
