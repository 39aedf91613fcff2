import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.graphs import compute_components_and_degrees
from tests.llm.samples import documents, apply_random_edits, generate_text
from tianguis.llm.arrays import lengths_to_offsets
from tianguis.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tianguis.llm.links import assign_tiles
from tianguis.llm.set_skipping import SkippingJoin


def brute_force_jaccard_join(texts, width, percent):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), *result)
        for doc_id, result in compute_components_and_degrees(
            list(shingle_sets), is_similar
        ).items()
    )


def build_join_index(sets, threshold):
    return SkippingJoin(
        np.array([v for values in sets for v in values]),
        lengths_to_offsets([len(values) for values in sets]),
        threshold,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.booleans()),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 20),
)
def test_skipping_join_matches_brute_force(rows, threshold_numerator):
    sets, query_mask = zip(*rows, strict=True)
    threshold = Fraction(threshold_numerator, 20)
    actual = [
        (query_id, matches.tolist())
        for query_id, matches in build_join_index(sets, threshold).answers(
            np.array(query_mask)
        )
    ]
    assert sorted(actual) == [
        (
            i,
            [
                j
                for j, b in enumerate(sets)
                if Fraction(len(a & b), len(a | b)) >= threshold
            ],
        )
        for i, a in enumerate(sets)
        if query_mask[i]
    ]


def test_near_duplicate_matches_are_derived_from_single_probe():
    sets = [set(range(100)) - {i} | {1000 + i} for i in range(30)]
    index = build_join_index(sets, Fraction(4, 5))
    assert all(len(matches) == 30 for _, matches in index.answers(np.ones(30, bool)))
    assert (index.n_probed, index.n_derived) == (1, 29)


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(4, 85, 400_000), (5, 80, 4000), (1, 50, 4000)],
)
def test_handles_clusters_chains_and_boilerplate_across_tile_sizes(
    spark, width, percent, block_shingles
):
    rng = random.Random(width)
    footer = generate_text(rng, 25)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    originals = [
        generate_text(rng, rng.choice([3, 8, 30, 100, 300])) for _ in range(20)
    ]
    texts = chain + [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(1, 12))} {footer}" for _ in range(120)
    ] + [originals[0]] * 120
    result_df = jaccard_join(
        documents(spark, texts), width, percent / 100, block_shingles
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        dict(enumerate(texts)), width, percent
    )


def test_handles_large_cluster_with_outliers_and_duplicate_rows(spark):
    rng = random.Random(3)
    original = generate_text(rng, 220)
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 2, 3, 5]))
        for _ in range(400)
    ]
    texts += texts[:40]
    rows = [*enumerate(texts), *enumerate(texts[:30])]
    result_df = jaccard_join(documents(spark, rows), 4, 0.85, block_shingles=15_000)
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        dict(enumerate(texts)), 4, 85
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []

    def spy_assign_tiles(df, block_weight):
        tiled_df = assign_tiles(df, block_weight)
        tiled_row_counts.append(tiled_df.selectExpr("explode(tiles)").count())
        return tiled_df

    monkeypatch.setattr("tianguis.llm.jaccard_join.assign_tiles", spy_assign_tiles)
    page = generate_text(random.Random(4), 200)
    n = 20_000
    result_df = jaccard_join(documents(spark, [f"visit {i} {page}" for i in range(n)]))
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, n - 1, n)
    ]
    assert tiled_row_counts == [0]


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    rng = random.Random(1)
    numbers = [str(n) for n in range(24)]
    long_text = generate_text(rng, 80_000)
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: "Two Words",
        5: "two\x0bwords",
        6: "two\xa0words",
        7: "É",
        8: "é",
    }
    texts |= {
        9: " ".join(numbers[:20]),
        10: " ".join(numbers[:23]),
        11: " ".join(numbers[4:]),
        -12: long_text,
    }
    texts |= {13: apply_random_edits(rng, long_text, 50)}
    rows = [*texts.items(), (4, "Two Words"), (10, texts[10]), (None, "two words")]
    actual = jaccard_join(
        documents(spark, rows, ["node", "digest", "n_links"]), 4, 0.85
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_jaccard_join(texts, 4, 85)
    linked_components = {row.doc_id: row.component_id for row in actual if row.n_links}
    assert linked_components == {4: 4, 5: 4, 9: 9, 10: 9, -12: -12, 13: -12}


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (5, text_a),
        (3, apply_random_edits(rng, text_a, 1)),
        (9, text_a),
        (1, text_b),
        (1, text_c),
        (None, text_a),
        (6, None),
        (7, None),
    ]
    docs_df = documents(spark, rows, ["row", "component_id"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        1,
        3,
        6,
        7,
    ]
