"""Synthetic text and document generators for the corpus tests."""

import random

SYLLABLES = (
    "ba be ce da di fo ga hu ka le li ma ne ño po qué ra ri su ta ve wo xi zü".split()
)
COMMON_WORDS = "the of and to in a is that it for".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 16))
        sentences.append(
            " ".join(words(rng, length)).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` edits to the text, each replacing a word with zero to two random words."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def documents(spark, rows, extra_columns=(), n_partitions=3):
    """Build a DataFrame from texts or (id, text) pairs, adding ``extra_columns`` to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), "doc_id long, text string"
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))
