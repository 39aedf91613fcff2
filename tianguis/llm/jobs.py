"""Jobs that run the corpus operators on a data directory. Each returns a report that can be compared between runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.llm.chat_format import audit_chats
from tianguis.llm.chat_layouts import turns_to_records
from tianguis.llm.corpus import Corpus, in_fold
from tianguis.llm.decontamination import flag_contamination
from tianguis.llm.embedding_dedup import dedup_embeddings
from tianguis.llm.html_extraction import extract_main_text, fit_block_labeller
from tianguis.llm.jaccard_join import jaccard_join
from tianguis.llm.licenses import scan_licenses
from tianguis.llm.packing import pack_documents
from tianguis.llm.quality import document_statistics, fit_quality, score_quality
from tianguis.llm.repeats import find_repeats, summarize_repeats
from tianguis.llm.tokens import read_tokenizer
from tianguis.llm.toxicity import fit_toxicity, score_toxicity
from tianguis.operators.staging import stage

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
# A mention of a licence's name is weaker evidence than a match on its text.
MENTION_SCORE = 0.5


def _training_labels(corpus: Corpus, column: str, held_out: Column) -> DataFrame:
    return corpus.labels.filter(~held_out).select(
        "doc_id", F.col(column).alias("label")
    )


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_labels(corpus: Corpus) -> DataFrame:
    """Return the toxicity training labels. A quarter of the ids is held out for evaluation."""
    return _training_labels(corpus, "toxic", in_fold(2, 4))


def pack_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the pieces with a checksum of their token ids."""
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    pieces = pack_documents(
        Corpus(spark, data_dir).documents, tokenizer, END_OF_DOCUMENT_ID, capacity=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated passages of 400 bytes or more and report what is removed from each document."""
    return summarize_repeats(
        find_repeats(Corpus(spark, data_dir).documents, min_bytes=400)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard index of at least 0.85."""
    return jaccard_join(
        Corpus(spark, data_dir).documents, shingle_words=4, threshold=0.85
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, then hash the turns and loss mask parsed back from that text."""
    return audit_chats(turns_to_records(Corpus(spark, data_dir).conversations))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different parameters."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.benchmark)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and mark one per cluster to keep."""
    return dedup_embeddings(Corpus(spark, data_dir).embeddings, threshold=0.9)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, by name (the base labels) or by matching text."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    n_mentions = F.array_size("mentions").cast("long")
    return scan_licenses(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        n_mentions.alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.greatest(
            F.array_max("spans.coverage"),
            F.when(n_mentions > 0, MENTION_SCORE).otherwise(0.0),
        ).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on three quarters of the labels and score every document."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity(corpus.documents, toxicity_labels(corpus))
    return _to_predictions(
        score_toxicity(corpus.documents, model), in_fold(2, 4), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text quality classifier on two thirds of the labels and score every document."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    statistics = stage(document_statistics(corpus.documents)).frame
    model = fit_quality(statistics, _training_labels(corpus, "quality", held_out))
    return _to_predictions(score_quality(statistics, model), held_out, 0.5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = Corpus(spark, data_dir).pages
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
