"""Tests for benchmark decontamination. All questions are synthetic; none come from a real benchmark."""

import random

from tests.llm.samples import documents, generate_text
from tianguis.llm import jobs
from tianguis.llm.corpus import Corpus
from tianguis.llm.decontamination import drop_contaminated, flag_contamination

TEMPLATE = (
    "{} walks to the old market in {} and {} needs {} for the same road. "
    "If {} starts before {}, when does {} catch up with {} there?"
)
QUESTION = TEMPLATE.format(
    "Alice", "30 minutes", "Bob", "20 minutes", "Alice", "Bob", "Bob", "Alice"
)
SHORT_ITEM = "why is the sky so blue"


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 as doc_id", "2 as window"
    )


def collect_contamination_flags(spark, texts):
    benchmark_df = benchmark(
        spark, [(7, QUESTION), (8, SHORT_ITEM), (9, "the old market")]
    )
    return (
        flag_contamination(documents(spark, texts), benchmark_df)
        .sort("doc_id")
        .collect()
    )


def test_flags_copies_and_reparameterised_questions(spark):
    rng = random.Random(1)
    altered = TEMPLATE.format(
        "Mary Jane",
        "2.5 hours",
        "Íñigo",
        "ninety seconds",
        "Mary Jane",
        "Íñigo",
        "Íñigo",
        "Mary Jane",
    )
    texts = [
        QUESTION,
        QUESTION.upper(),
        QUESTION.replace(" ", " —\n"),
        altered,
        QUESTION.lower().replace("30", "45"),
    ]
    actual = collect_contamination_flags(
        spark,
        [
            f"{generate_text(rng, 50)} {text} and {generate_text(rng, 50)}"
            for text in [*texts, SHORT_ITEM]
        ],
    )
    assert [(row.item_id, row.coverage, row.altered) for row in actual] == [
        *[(7, 1.0, False)] * 3,
        *[(7, 1.0, True)] * 2,
        (8, 1.0, False),
    ]


def test_does_not_flag_inconsistent_slots_fragments_or_tables(spark):
    distinct_names = TEMPLATE.format(
        "Carl", "5 days", "Dora", "7 days", "Emil", "Fay", "Gus", "Hana"
    )
    repeated_name = TEMPLATE.format(
        "Carl", "5 days", "Carl", "5 days", "Carl", "Carl", "Carl", "Carl"
    )
    fragment, passage = (" ".join(QUESTION.split()[:n]) for n in (12, 13))
    actual = collect_contamination_flags(
        spark,
        [
            distinct_names,
            repeated_name,
            fragment,
            "Alice 30 km Bob 20 kg " * 9,
            "the old market",
            passage,
        ],
    )
    assert [row.contaminated for row in actual] == [False] * 5 + [True]


def test_flags_questions_with_many_names_numbers_and_units(spark):
    speed_template = "{} drives {} in {} and {} drives {} in {}. Who is faster?"
    questions = [
        (
            speed_template,
            "Tom|60 miles|2 hours|Mary|90 miles|3 hours",
            "Raj|80 km|4 hours|Lena|50 km|5 hours",
        ),
        (
            "Who carries the most? {}, {}, {}, {}",
            "Tom 1 kg|Sue 2 kg|Bob 3 kg|Eve 4 kg",
            "Al 9 lb|Jo 8 lb|Ed 7 lb|Vi 6 lb",
        ),
        (
            "{} in {}, {} in {}: who?",
            "Tom 6 miles|2 hours|Sue 9 miles|3 hours",
            "Raj 8 km|4 days|Lena 7 km|5 days",
        ),
        ("Convert {} to {}.", "60 miles|km", "3 pounds|grams"),
    ]
    items = [template.format(*values.split("|")) for template, values, _ in questions]
    texts = [template.format(*values.split("|")) for template, _, values in questions]
    items.append("Tom 1 kg Sue 2 kg Bob 3 kg Eve 4 kg Ian 5 kg")
    texts.append("Al 9 lb Jo 8 lb Ed 7 lb Vi 6 lb Cy 5 lb")
    texts.append(speed_template.format("Raj", "4 km", "4 km", "Raj", "4 km", "4 km"))
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 30)} so {text} and {generate_text(rng, 30)}"
            for text in texts
        ],
    )
    actual = (
        flag_contamination(docs, benchmark(spark, [*enumerate(items)]))
        .sort("doc_id")
        .collect()
    )
    assert [(row.item_id, row.coverage, row.altered) for row in actual] == [
        *((item_id, 1.0, True) for item_id in range(4)),
        *[(None, 0.0, False)] * 2,
    ]


def test_edge_case_rows_without_broadcast(spark, as_if_large):
    fragments = QUESTION[:50], QUESTION[50:100]
    long_text = f"{generate_text(random.Random(2), 400_000)} {QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (None, QUESTION),
        (None, "clean"),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (4, long_text),
    ]
    docs = documents(
        spark,
        [*rows, (5, fragments[0]), (6, fragments[1])],
        ["row", "item_id", "n_items", "version"],
    )
    benchmark_df = benchmark(
        spark,
        [
            (2, QUESTION),
            (2, QUESTION),
            (5, QUESTION),
            (6, None),
            (7, ""),
            (None, SHORT_ITEM),
        ],
    )
    actual = [
        (row.doc_id or 0, row.n_items, row.item_id)
        for row in flag_contamination(docs, benchmark_df).collect()
    ]
    assert len(actual) == 10 and sorted(row for row in actual if row[1]) == [
        (0, 2, 2),
        (3, 2, 2),
        (3, 2, 2),
        (4, 2, 2),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id or 0 for row in clean_df.collect()
    ) == [0, 1, 2, 3, 5, 6]


def test_empty_input_and_empty_benchmark(spark):
    assert collect_contamination_flags(spark, []) == []
    assert (
        not flag_contamination(documents(spark, [QUESTION]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_benchmark_leaks_job_matches_reference(spark, small_tables):
    corpus = Corpus(spark, small_tables)
    items = [row.text for row in corpus.benchmark.collect()]
    expected = {
        row.doc_id
        for row in corpus.documents.collect()
        if any(item in row.text for item in items)
    }
    flagged = jobs.benchmark_leaks(spark, small_tables).filter("contaminated").collect()
    assert expected and {row.doc_id for row in flagged} == expected
