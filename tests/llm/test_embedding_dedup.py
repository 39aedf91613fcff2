import math

import numpy as np
import pytest

from tests.llm.graphs import compute_components_and_degrees
from tianguis.llm.embedding_dedup import dedup_embeddings, passes_needed


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 as node", "2 as kept")


def answers(df):
    rows = df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.component_id, row.n_links) for row in rows}


def brute_force_components(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    return compute_components_and_degrees(
        range(len(vectors)), lambda a, b: adjacency[a][b]
    )


def make_vector_at_cosine(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_finds_all_edges_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 32)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.995) for _ in range(200)] + [
        vectors[0]
    ] * 150
    vectors += [
        make_vector_at_cosine(rng, vectors[1], rng.uniform(0.94, 0.999))
        for _ in range(200)
    ]
    vectors += vectors[-20:]
    embeddings_df = make_embeddings_df(
        spark, [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    )
    assert answers(
        dedup_embeddings(embeddings_df, window=64, block_vectors=50)
    ) == brute_force_components(np.array(vectors))


def test_isolated_pair_recall_near_threshold_is_independent_of_partition_count(
    spark, configure
):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((800, 48)))
    vectors += [
        make_vector_at_cosine(rng, vector, 0.905 if i % 2 else 0.895)
        for i, vector in enumerate(vectors)
    ]
    embeddings_df = make_embeddings_df(
        spark, [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    )
    actual = answers(dedup_embeddings(embeddings_df, recall=0.95, window=16))
    matched_ids = {vec_id for vec_id, (_, n_links) in actual.items() if n_links}
    assert (
        all(
            vec_id % 2 and actual[vec_id] == (vec_id % 800, 1) for vec_id in matched_ids
        )
        and len(matched_ids) >= 0.93 * 800
    )
    configure({"spark.sql.shuffle.partitions": "17"})
    assert answers(dedup_embeddings(embeddings_df, recall=0.95, window=16)) == actual


def test_finds_isolated_pairs_within_large_cluster(spark):
    rng = np.random.default_rng(3)
    centroid = rng.standard_normal(64)
    cluster = [
        make_vector_at_cosine(rng, centroid, math.sqrt(0.75)) for _ in range(700)
    ]
    for anchor, other in zip(
        cluster[:300],
        [make_vector_at_cosine(rng, centroid, math.sqrt(0.75)) for _ in range(300)],
        strict=True,
    ):
        orthogonal = other - (other @ anchor) * anchor
        cluster.append(
            0.905 * anchor
            + math.sqrt(1 - 0.905**2) * orthogonal / np.linalg.norm(orthogonal)
        )
    near_duplicates = [
        make_vector_at_cosine(rng, cluster[699], 0.9999) for _ in range(100)
    ]
    vectors = np.array([*cluster, *near_duplicates, *rng.standard_normal((1900, 64))])
    embeddings_df = make_embeddings_df(
        spark, [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    )
    actual = answers(dedup_embeddings(embeddings_df, window=8, block_vectors=10))
    expected = brute_force_components(vectors)
    assert all(
        actual[vec_id][1] <= n_links for vec_id, (_, n_links) in expected.items()
    )
    assert all(actual[vec_id] == expected[vec_id] for vec_id in range(1000, 1100))
    assert (
        sum(actual[vec_id][0] == actual[700 + vec_id][0] for vec_id in range(300))
        >= 0.99 * 300
    )


def test_edge_case_rows_and_similarity_equal_to_threshold(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0, 3.0]),
        (21, [0.0, 1.0, 3.0]),
        (22, [1e300, 1e300]),
        (23, [1e-300, 1e-300]),
        (24, [-1.0, -1.0]),
    ]
    rows += [
        *enumerate(invalid_embeddings),
        (20, [1.0, 0.0, 3.0]),
        (None, [1.0, 1.0]),
        (25, [1.0] * 50_000),
    ]
    singletons = {i: (i, 0) for i in [*range(12), 24, 25]}
    assert answers(dedup_embeddings(make_embeddings_df(spark, rows))) == singletons | {
        20: (20, 1),
        21: (20, 1),
        22: (22, 1),
        23: (22, 1),
    }


def test_empty_input(spark):
    assert dedup_embeddings(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("n_vectors", "n_passes"), [(500, 1), (50_000, 12), (5_000_000, 39)]
)
def test_pass_count_grows_sublinearly_with_vector_count(n_vectors, n_passes):
    assert passes_needed(n_vectors, 512, 0.9, 0.995) == n_passes
