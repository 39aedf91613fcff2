import random

import pytest

import corpus_pipeline
from tests.llm.samples import apply_random_edits, generate_text
from tianguis.sources.exports import get_current_export_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, benchmark_text):
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 55)
    benchmark_text = generate_text(rng, 30)
    clean_rows = [(i, generate_text(rng, 100)) for i in range(20, 40)] + [
        (None, "no id"),
        (9, None),
        (10, ""),
        (11, generate_text(rng, 100_000)),
    ]
    # The insult is synthetic test data.
    texts = [
        (1, "You stupid idiot, you moron."),
        (2, original),
        (3, apply_random_edits(rng, original, 2)),
        (4, original),
    ]
    prefix_a = generate_text(rng, 100)
    prefix_b = generate_text(rng, 100)
    texts += [
        (5, f"{prefix_a}:{passage}:1"),
        (6, f"{prefix_b};{passage};2"),
        (7, f"{generate_text(rng, 50)} {benchmark_text}"),
    ]
    texts += [(8, "twice"), (8, "twice")]
    data_dir = write_corpus(spark, tmp_path, texts + clean_rows, benchmark_text)
    output_dir = str(tmp_path / "out")

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('stopped on purpose')) as text")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    decontaminated_df = spark.read.parquet(
        get_current_export_path(spark, f"{output_dir}/decontamination")
    )
    expected = [
        *clean_rows,
        (2, original),
        (5, f"{prefix_a}::1"),
        (6, f"{prefix_b};;2"),
        (8, "twice"),
        (8, "twice"),
    ]
    assert (
        decontaminated_df.schema
        == spark.read.parquet(f"{data_dir}/documents.parquet").schema
    )
    assert sorted((row[:2] for row in decontaminated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert decontaminated_df.filter("not n_chars <=> length(text)").isEmpty()
    assert packed_df.filter("start = 0").count() == len(expected)


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    # The digit sequences are synthetic test data.
    rng = random.Random(2)
    shared_text, fifty_words, unique_text, intra_doc_repeat = (
        " ".join(rng.choices("0123456789", k=n)) for n in (51, 50, 80, 70)
    )
    cases = [
        (f"one {shared_text} two", "one  two"),
        (f"año:{shared_text};four", "año:;four"),
        (shared_text, ""),
        (f"{intra_doc_repeat} and {intra_doc_repeat}", " and "),
        ("ha " * 52 + "end", " end"),
        *(
            (text, text)
            for text in (
                f"five. {fifty_words} six",
                f"nine. {fifty_words} seven",
                unique_text,
                shared_text[:50],
                shared_text[50:],
                None,
            )
        ),
    ]
    docs_df = spark.createDataFrame(
        [(i, text, None, "web", None) for i, (text, _) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    actual = (
        corpus_pipeline.cut_repeated_passages(spark, docs_df.coalesce(1), "")
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [expected for _, expected in cases]


@pytest.mark.parametrize("texts", [[], [(1, "some words")]])
def test_stages_preserve_conflicting_columns_and_handle_empty_input(
    spark, tmp_path, texts
):
    data_dir = write_corpus(spark, tmp_path, texts, None)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", "1 as row", "2 as score", "3 as version", "4 as ids"
    )
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        assert (
            stage_fn(spark, docs_df, data_dir).drop("n_chars").collect()
            == docs_df.drop("n_chars").collect()
        )
    assert corpus_pipeline.pack(spark, docs_df, data_dir).count() == len(texts)
