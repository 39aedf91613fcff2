"""Near-duplicate detection for embeddings using random-hyperplane LSH and sorted sliding windows.

Each pass assigns every vector a 64-bit LSH key, sorts the vectors by that key, and compares each one
with a bounded window of the following rows. Similar vectors share long key prefixes, so they are likely
to sort close together in some pass. Verified pairs from all passes are merged into connected components.

In a dense cluster, a run of vectors with the same prefix can exceed the window size. These runs get a
tiled all-pairs comparison, so recall does not drop as density increases.

A window cannot cover all of a large group, so links within each component are then counted exactly.
Core vectors, those within half the threshold angle of the component's pivot (its first vector), all link
to each other and need no pairwise comparison. The remaining fringe vectors are compared with the whole
component, tile by tile.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tianguis.llm.arrays import unpack_list_array, run_offsets
from tianguis.llm.links import TILE_KEY, assign_tiles, find_components, label_classes
from tianguis.llm.tasks import Batches, Columns, iter_groups, map_batches
from tianguis.operators.components import find_component_roots
from tianguis.operators.joins import join_groups, join_lookup, stage_groups
from tianguis.operators.staging import (
    Staged,
    repartition_across_cores,
    stage,
    task_count,
)

KEY_BITS = 64
# The vectors are shuffled once per pass, so this many copies of them are on disk at a time.
PASSES_PER_BATCH = 3
BLOCK_VECTORS = 1000
# The tiles of long runs are compared strip by strip, so their blocks can be this many times larger.
RUN_BLOCK_FACTOR = 4
STRIP_VECTORS = 256
ROUNDING_TOLERANCE = 1e-9

SORT_COLUMNS = ["pass", "dimensions", "key", "draw"]


def passes_needed(n_vectors: int, window: int, threshold: float, recall: float) -> int:
    """Return the number of passes needed to reach ``recall`` for an isolated pair exactly at the threshold."""
    if n_vectors <= window + 1 or threshold == 1:
        return 1
    recall_per_pass = (1 - math.acos(threshold) / math.pi) ** math.log2(
        n_vectors / window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - recall_per_pass))


def prefix_bits(n_vectors: int, window: int, pass_index: int) -> int:
    """Return the key prefix length for a pass. All vectors sharing that many leading bits are compared.

    Averaged over the passes, the length is at most the fractional value assumed by ``passes_needed``.
    """
    mean_bits = max(0, math.log2(n_vectors / window))
    return math.floor(mean_bits * (pass_index + 1)) - math.floor(mean_bits * pass_index)


def _scale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, scaling each vector by a power of two so its squares stay in float range."""
    values, offsets = unpack_list_array(column)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return (
        np.ldexp(values.astype(np.float64), -np.repeat(exponents, np.diff(offsets))),
        offsets,
    )


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    return _scale_vectors(column)[0].reshape(len(column), -1)


def _similarity_mask(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the row pairs of ``a`` and ``b`` whose cosine similarity is at least ``threshold``.

    Borderline pairs are recomputed deterministically so that every task gets the same result.
    """
    sq_norms_a = (a * a).sum(axis=1)
    sq_norms_b = (b * b).sum(axis=1)
    cosines = (a / np.sqrt(sq_norms_a)[:, None]) @ (b / np.sqrt(sq_norms_b)[:, None]).T
    linked = cosines >= threshold - ROUNDING_TOLERANCE
    i, j = np.nonzero(linked & (cosines < threshold + ROUNDING_TOLERANCE))
    linked[i, j] = (a[i] * b[j]).sum(axis=1) / np.sqrt(
        sq_norms_a[i] * sq_norms_b[j]
    ) >= threshold
    return linked


def _hash_batches(batches: Batches, passes: range, seed: int) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            rows = batch.filter(lengths == dimensions)
            vectors = _to_scaled_matrix(rows["embedding"])
            for pass_index in passes:
                planes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dimensions, KEY_BITS)
                )
                yield {name: rows[name] for name in rows.column_names} | {
                    "pass": np.full(len(rows), pass_index),
                    "dimensions": np.full(len(rows), dimensions),
                    "key": np.packbits(vectors @ planes > 0)
                    .view(">i8")
                    .astype(np.int64),
                }


def _add_lsh_keys(df: DataFrame, passes: range, seed: int) -> DataFrame:
    schema = StructType(
        [*df.schema, *StructType.fromDDL("pass int, dimensions int, key long")]
    )
    return map_batches(df, partial(_hash_batches, passes=passes, seed=seed), schema)


def _batch_passes(passes: range) -> list[range]:
    return [
        passes[start : start + PASSES_PER_BATCH] for start in passes[::PASSES_PER_BATCH]
    ]


def _sliding_window_edges(
    rows: pa.RecordBatch, window: int, threshold: float
) -> Iterator[Columns]:
    """Compare each sorted row with the next ``window`` rows and yield edges to the local component roots."""
    for start, stop in pairwise(
        run_offsets(rows["pass"].to_numpy(), rows["dimensions"].to_numpy()).tolist()
    ):
        vectors = _to_scaled_matrix(rows["embedding"][start:stop])
        nodes = rows["node"].to_numpy()[start:stop]
        for offset in range(0, len(nodes), window):
            linked = _similarity_mask(
                vectors[offset : offset + window],
                vectors[offset : offset + 2 * window],
                threshold,
            )
            a, b = np.nonzero(linked)
            in_window = (b > a) & (b - a <= window)
            roots = find_component_roots(a[in_window], b[in_window], linked.shape[1])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            if len(non_roots):
                yield {
                    "node": nodes[offset + non_roots],
                    "leader": nodes[offset + roots[non_roots]],
                }


def _scan_partition(
    batches: Batches, window: int, threshold: float
) -> Iterator[Columns]:
    """Yield the edges within a sorted partition, then its head and tail rows tagged by boundary id (``seam``)."""
    head = tail = None
    for batch in batches:
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        for edges in _sliding_window_edges(rows, window, threshold):
            yield edges | dict.fromkeys(["seam", "row"], pa.nulls(len(edges["node"])))
        if head is None or len(head) < window:
            head = rows[:window]
        tail = rows[-window:]
    for boundary_id, rows in enumerate(
        [head, tail] if head else [], TaskContext.get().partitionId()
    ):
        boundary_rows = {
            "seam": np.full(len(rows), boundary_id),
            "row": rows.to_struct_array(),
        }
        yield boundary_rows | dict.fromkeys(["node", "leader"], pa.nulls(len(rows)))


def _scan_partition_boundaries(
    batches: Batches, window: int, threshold: float
) -> Iterator[Columns]:
    for rows in iter_groups(batches, "seam"):
        yield from _sliding_window_edges(rows, window, threshold)


def _run_passes(
    vectors: Staged, passes: range, window: int, threshold: float, seed: int
) -> DataFrame:
    """Run the given LSH passes and return edges (``node``, ``leader``) connecting the matched vectors."""
    vectors_df = vectors.frame.select("node", "embedding")
    keyed_df = _add_lsh_keys(vectors_df, passes, seed).withColumn(
        "draw", F.xxhash64("node", "pass")
    )
    # Each partition must be longer than the window, or the boundary scan would miss pairs.
    n_partitions = max(
        1,
        min(
            task_count(vectors_df.sparkSession),
            len(passes) * vectors.n_rows // (16 * window),
        ),
    )
    sorted_df = keyed_df.repartitionByRange(
        n_partitions, *SORT_COLUMNS
    ).sortWithinPartitions(*SORT_COLUMNS)

    schema = StructType(
        [
            *StructType.fromDDL("node long, leader long, seam int"),
            StructField("row", keyed_df.schema),
        ]
    )
    scanned_df = stage(
        map_batches(
            sorted_df,
            partial(_scan_partition, window=window, threshold=threshold),
            schema,
        )
    ).frame
    boundary_df = scanned_df.filter("seam is not null").select("seam", "row.*")
    boundary_df = boundary_df.repartition("seam").sortWithinPartitions(
        "seam", *SORT_COLUMNS
    )
    boundary_edges_df = map_batches(
        boundary_df,
        partial(_scan_partition_boundaries, window=window, threshold=threshold),
        "node long, leader long",
    )
    return (
        scanned_df.filter("seam is null")
        .select("node", "leader")
        .unionByName(boundary_edges_df)
    )


def _link_in_tiles(batches: Batches, threshold: float) -> Iterator[Columns]:
    """Yield edges between components that are connected by a matching pair within a tile."""
    for tile in iter_groups(batches, *TILE_KEY):
        block = tile["block"].to_numpy()
        component = tile["component"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        vectors = _to_scaled_matrix(tile["embedding"])
        low_idx = np.flatnonzero(block == low)
        high_idx = np.flatnonzero(block == high)
        for start in range(0, len(low_idx), STRIP_VECTORS):
            a = low_idx[start : start + STRIP_VECTORS]
            b = high_idx[start if low == high else 0 :]
            i, j = np.nonzero(_similarity_mask(vectors[a], vectors[b], threshold))
            is_new_link = component[a[i]] != component[b[j]]
            roots = component[
                find_component_roots(a[i[is_new_link]], b[j[is_new_link]], len(tile))
            ]
            is_merged = roots != component
            if is_merged.any():
                yield {"node": component[is_merged], "leader": roots[is_merged]}


def _complete_long_runs(
    vectors: Staged,
    components: Staged,
    passes: range,
    window: int,
    threshold: float,
    seed: int,
    block_vectors: int,
) -> DataFrame:
    """Merge components further by comparing all pairs in same-prefix runs that are longer than the window.

    A run's largest component is its dominant component (``crowd``) if it exceeds the window size. Its vectors
    are already connected, so they are not compared with each other again.
    """
    vectors_df = join_lookup(
        vectors.frame.select("node", "embedding"), components, ["node"], "left"
    )
    prefix_lengths = (
        prefix_bits(vectors.n_rows, window, pass_index) for pass_index in passes
    )
    masks = F.array(
        *(F.lit(-1 << KEY_BITS - n if n else 0).cast("long") for n in prefix_lengths)
    )
    run_key = F.xxhash64(
        "pass", "dimensions", F.col("key").bitwiseAND(masks[F.col("pass")])
    )

    sizes_df = (
        _add_lsh_keys(vectors_df, passes, seed)
        .groupBy(run_key.alias("group"), "component")
        .agg(F.count("*").alias("n"))
    )
    dominant = F.max(
        F.when(
            F.col("component").isNotNull() & (F.col("n") > window),
            F.struct("n", "component"),
        )
    )
    sizes_df = sizes_df.groupBy("group").agg(
        F.sum("n").alias("n_rows"), dominant.alias("crowd")
    )
    n_rows = F.col("n_rows")
    n_dominant = F.coalesce("crowd.n", F.lit(0))
    block_size = RUN_BLOCK_FACTOR * block_vectors
    long_runs = stage(
        sizes_df.filter((n_rows > window + 1) & (n_rows > n_dominant)).select(
            "group",
            F.col("crowd.component").alias("crowd"),
            F.ceil((n_rows - n_dominant) / block_size).alias("loose_blocks"),
            F.ceil(n_dominant / block_size).alias("crowd_blocks"),
        )
    )
    if not long_runs.n_rows:
        return components.frame

    n_other_blocks = F.col("loose_blocks")
    n_dominant_blocks = F.col("crowd_blocks")
    row_hash = F.xxhash64("node", "group")
    is_dominant = F.col("component") == F.col("crowd")
    edge_dfs = []
    for pass_batch in _batch_passes(passes):
        assigned_df = join_lookup(
            _add_lsh_keys(vectors_df, pass_batch, seed).withColumn("group", run_key),
            long_runs,
            ["group"],
        ).select(
            "group",
            "embedding",
            F.coalesce("component", "node").alias("component"),
            F.when(is_dominant, n_other_blocks + F.pmod(row_hash, n_dominant_blocks))
            .otherwise(F.pmod(row_hash, n_other_blocks))
            .alias("block"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_dominant, n_other_blocks).otherwise(
                        n_other_blocks + n_dominant_blocks
                    )
                    - 1,
                )
            ).alias("other"),
        )
        tiled_df = assigned_df.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        tiled_df = repartition_across_cores(
            tiled_df.drop("other"), *TILE_KEY
        ).sortWithinPartitions(*TILE_KEY)
        edges = stage(
            map_batches(
                tiled_df,
                partial(_link_in_tiles, threshold=threshold),
                "node long, leader long",
            )
        )
        if edges.n_rows:
            edge_dfs.append(edges.frame)
    existing_edges_df = components.frame.withColumnRenamed("component", "leader")
    return (
        find_components(reduce(DataFrame.unionByName, edge_dfs, existing_edges_df))
        if edge_dfs
        else components.frame
    )


def _mark_fringe(batches: Batches, threshold: float) -> Iterator[Columns]:
    """Set ``member`` to true for vectors that are more than half the threshold angle from their pivot."""
    for batch in batches:
        (values, offsets), (pivot, _) = _scale_vectors(
            batch["embedding"]
        ), _scale_vectors(batch["pivot"])
        products = values * pivot, values * values, pivot * pivot
        dot, sq_norm, pivot_sq_norm = (
            np.add.reduceat(product, offsets[:-1]) for product in products
        )
        is_fringe = (
            dot / np.sqrt(sq_norm * pivot_sq_norm)
            < math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
        )
        yield {name: batch[name] for name in batch.column_names} | {"member": is_fringe}


def _count_in_tiles(batches: Batches, threshold: float) -> Iterator[Columns]:
    for tile in iter_groups(batches, *TILE_KEY):
        is_fringe = tile["member"].to_numpy(zero_copy_only=False)
        block = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        vectors = _to_scaled_matrix(tile["embedding"])
        copies = tile["copies"].to_numpy()
        a = np.flatnonzero(is_fringe & (block == low))
        b = np.flatnonzero(block == high)
        linked = _similarity_mask(vectors[a], vectors[b], threshold)
        if low == high:
            linked &= (b > a[:, None]) | ~is_fringe[b]
        n_links = np.zeros(len(tile), np.int64)
        n_links[a] += linked @ copies[b]
        n_links[b] += copies[a] @ linked
        yield {"node": tile["node"], "n_links": n_links}


def _count_links(
    vectors_df: DataFrame,
    components_df: DataFrame,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Return partial counts (``node``, ``n_links``) that sum to each node's links within its component."""
    linked_df = vectors_df.select("node", "embedding", F.col("n_rows").alias("copies"))
    linked_df = stage(
        linked_df.join(
            components_df.withColumnRenamed("component", "group").hint("merge"), "node"
        )
    ).frame
    pivot = F.first(
        F.when(F.col("node") == F.col("group"), F.col("embedding")), ignorenulls=True
    ).alias("pivot")
    pivots = stage_groups(
        linked_df.groupBy("group").agg(F.count("*").alias("n_rows"), pivot)
    )
    schema = StructType([*linked_df.schema, *StructType.fromDDL("member boolean")])
    with_pivot_df = join_groups(linked_df, pivots, ["group"], "node")
    flagged_df = stage(
        map_batches(with_pivot_df, partial(_mark_fringe, threshold=threshold), schema)
    ).frame

    core_df = flagged_df.filter("not member").select("group", "node", "copies")
    core_sizes = stage_groups(
        core_df.groupBy("group").agg(
            F.count("*").alias("n_rows"), F.sum("copies").alias("n_vectors")
        )
    )
    core_counts_df = join_groups(core_df, core_sizes, ["group"], "node").selectExpr(
        "node", "n_vectors - copies as n_links"
    )

    tiled_df = assign_tiles(
        flagged_df.withColumns({"weight": F.lit(1), "mutual": F.lit(True)}),
        block_vectors,
    )
    tiled_df = repartition_across_cores(
        tiled_df.select(
            "node", "embedding", "copies", "member", "block", F.inline("tiles")
        ),
        *TILE_KEY
    )
    count_fn = partial(_count_in_tiles, threshold=threshold)
    return core_counts_df.unionByName(
        map_batches(
            tiled_df.sortWithinPartitions(*TILE_KEY),
            count_fn,
            "node long, n_links long",
        )
    )


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    window: int = 512,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group near-duplicate rows (``vec_id``, ``embedding``) by cosine similarity, computed in double precision.

    Pairs are linked only if their similarity is at least ``threshold``. ``recall`` is the target probability
    of finding an isolated pair exactly at the threshold, regardless of local density, and determines the
    number of passes; recall is higher for closer pairs and larger groups. Returns one row per ``vec_id``
    with ``n_links``, ``component_id`` (the lowest id in its connected component) and ``kept`` (true for that id).

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked, nor
    are vectors of different lengths. Rows with a null id are dropped. Rows with the same id are deduplicated
    to one vector, chosen by hash. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and window at least 1."
        )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    digest = F.when(
        is_valid, F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    ).alias("digest")
    hashed_df = embeddings.filter("vec_id is not null").select(
        F.col("vec_id").cast("long"), "embedding", digest
    )

    digests_df = stage(
        hashed_df.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    ).frame
    valid_df = digests_df.filter("digest is not null")
    classes_df = valid_df.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n_rows")
    )
    representatives_df = hashed_df.withColumnRenamed("vec_id", "node").join(
        classes_df.hint("merge"), ["node", "digest"]
    )
    vectors = stage(representatives_df.dropDuplicates(["node", "digest"]))

    passes = range(passes_needed(vectors.n_rows, window, threshold, recall))
    edge_dfs = (
        _run_passes(vectors, pass_batch, window, threshold, seed)
        for pass_batch in _batch_passes(passes)
    )
    components_df = find_components(reduce(DataFrame.unionByName, edge_dfs))
    if vectors.n_rows > window + 1:
        components_df = _complete_long_runs(
            vectors,
            stage(components_df),
            passes,
            window,
            threshold,
            seed,
            block_vectors,
        )
    counts_df = _count_links(vectors.frame, components_df, threshold, block_vectors)
    labels = stage_groups(
        label_classes(vectors.frame.drop("embedding"), components_df, counts_df)
    )

    invalid_df = digests_df.filter("digest is null").selectExpr(
        "vec_id", "0L as n_links", "vec_id as component_id"
    )
    labelled_df = join_groups(valid_df, labels, ["digest"], "vec_id").select(
        *invalid_df.columns
    )
    return labelled_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )
