"""An exact similarity self-join of documents by the Jaccard index of their word shingles.

Spark co-locates the candidate sets, and ``set_skipping`` joins them within each task.

1. A set's *sample* is its lowest shingle hashes, sized so that two similar sets must share several.
2. Sampled shingles are counted over the corpus. As several must be shared, a set can ignore its most
   frequent ones, which removes boilerplate and stock phrases. The remaining shared shingles are its
   *prefix*. Similar sets share a prefix shingle; most documents have none and are filtered out here.
3. A set's blocking key (``home``) is its most frequent prefix shingle, so near duplicates mostly land in
   the same group. When two groups share a prefix shingle, the sets with the rarer key are replicated to
   the other group.
4. Only then are full sets shuffled. In an oversized group, links for sets close to the group's consensus
   are derived from that one comparison; see ``set_cores``. The rest is split into tiles, and each pair is
   evaluated once.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
    sorted_distinct,
    window_hashes,
)
from tianguis.llm.links import (
    LINK_COUNTS_SCHEMA,
    TILE_KEY,
    LinkAccumulator,
    assign_tiles,
    find_components,
    label_classes,
)
from tianguis.llm.set_cores import (
    select_core_memberships,
    count_core_links,
    find_oversized_groups,
    get_remaining_memberships,
)
from tianguis.llm.set_skipping import SkippingJoin, min_candidate_size
from tianguis.llm.tasks import (
    Batches,
    Columns,
    map_text_column,
    iter_groups,
    map_batches,
    with_row_struct,
)
from tianguis.llm.texts import NOT_WHITE_SPACE, Texts
from tianguis.operators.joins import join_groups, salted_join, stage_groups
from tianguis.operators.staging import repartition_across_cores, stage

# Target number of shingles per block. Each set also adds a fixed overhead, which bounds the sets per block.
BLOCK_SHINGLES = 400_000
SHINGLES_PER_SET = 500

SET_SCHEMA = "digest binary, shingles array<long>"


def _shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = texts.lower().words(NOT_WHITE_SPACE)
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words).view(np.int64)
    return [
        (
            sorted_distinct(shingles[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else window_hashes(hashes[start:stop], max(1, stop - start)).view(np.int64)
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def _sample_surplus(sizes: np.ndarray) -> np.ndarray:
    """Return the number of extra shingles to sample beyond those that a similar set may be missing."""
    return np.minimum(sizes // 20 + 4, sizes)


def _set_columns(sets: list[np.ndarray], subsets: list[np.ndarray]) -> Columns:
    return {
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "shingles": to_list_array(
            np.concatenate(subsets),
            lengths_to_offsets([len(subset) for subset in subsets]),
        ),
    }


def _build_full_sets(texts: Texts, shingle_words: int) -> Columns:
    sets = _shingle_sets(texts, shingle_words)
    return _set_columns(sets, sets)


def _sample_shingles(texts: Texts, shingle_words: int, threshold: Fraction) -> Columns:
    """Return each set's sample and its minimum overlap (``in_common``) with the sample of any similar set.

    The lowest shingles shared by two similar sets appear in each set's sample, up to that sample's surplus.
    """
    sets = _shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    min_sizes = min_candidate_size(sizes, threshold)
    lengths = (sizes - min_sizes + _sample_surplus(sizes)).tolist()
    samples = [
        shingles[:length] for shingles, length in zip(sets, lengths, strict=True)
    ]
    return {
        "n_shingles": sizes,
        "in_common": _sample_surplus(min_sizes),
        **_set_columns(sets, samples),
    }


def _compute_prefixes(samples: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the classes that pass the prefix filter, with their ``prefix`` and blocking key (``home``)."""
    postings = samples.select(
        F.col("doc_id").alias("node"), F.explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(F.count("*").alias("n_rows"))
    shared_shingles = (
        join_groups(
            postings, stage_groups(counts.filter("n_rows > 1")), ["shingle"], "node"
        )
        .groupBy("node")
        .agg(F.collect_set(F.struct("n_rows", "shingle")).alias("shared"))
    )
    prefix_length = F.array_size("shared") - F.col("in_common") + 1
    return (
        classes.join(shared_shingles.hint("merge"), "node")
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice(F.sort_array("shared"), 1, prefix_length))
        .select(
            *classes.columns,
            F.element_at("prefix", -1).alias("home"),
            F.col("prefix.shingle").alias("prefix"),
        )
    )


def _assign_candidate_groups(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Make each set a ``member`` of its blocking key's ``group``, and replicate it to other candidate groups."""
    size_ranges = stage(
        prefixes.select("home", "n_shingles", F.explode("prefix").alias("shingle"))
        .groupBy("shingle", "home")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    ).frame
    targets = size_ranges.select(
        "shingle", F.struct("home", "smallest", "largest").alias("host")
    )
    larger = F.greatest("smallest", "host.smallest")
    smaller = F.least("largest", "host.largest")
    group_pairs = (
        salted_join(size_ranges, targets, ["shingle"])
        .filter(F.col("home") < F.col("host.home"))
        .filter(larger * threshold.numerator <= smaller * threshold.denominator)
        .select("home", F.col("host.home.shingle").alias("group"))
        .distinct()
    )
    sets = prefixes.select(
        "home", "node", "digest", F.col("n_rows").alias("copies"), "n_shingles"
    )
    members = sets.withColumns({"group": F.col("home.shingle"), "member": F.lit(True)})
    replicas = salted_join(sets, group_pairs, ["home"]).withColumn(
        "member", F.lit(False)
    )
    memberships = members.unionByName(replicas).drop("home")
    return memberships.withColumns(
        {"weight": F.col("n_shingles") + SHINGLES_PER_SET, "mutual": F.lit(True)}
    )


def _join_tiles(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    for tile in iter_groups(batches, *TILE_KEY):
        is_member = tile["member"].to_numpy(zero_copy_only=False)
        block = tile["block"].to_numpy()
        low, high, is_mutual = (
            tile[name][0].as_py() for name in ("low", "high", "mutual")
        )
        accumulator = LinkAccumulator(
            tile["node"].to_numpy(), tile["copies"].to_numpy()
        )
        for probe, matches in SkippingJoin(
            *unpack_list_array(tile["shingles"]), threshold
        ).answers(is_member & (block == low)):
            in_tile = (
                (is_mutual & (matches > probe)) | ~is_member[matches]
                if low == high
                else block[matches] == high
            )
            accumulator.link(probe, matches[in_tile])
        yield accumulator.columns()


def _attach_shingle_sets(
    docs: DataFrame, memberships: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each ``node`` with its full set as ``shingles`` and its other membership columns as ``places``."""
    membership = F.struct(*memberships.drop("node", "digest").columns)
    by_node = memberships.groupBy("node", F.col("digest").alias("wanted")).agg(
        F.collect_list(membership).alias("places")
    )
    texts = docs.withColumnRenamed("doc_id", "node").join(by_node.hint("merge"), "node")
    sets = map_text_column(
        texts, partial(_build_full_sets, shingle_words=shingle_words), SET_SCHEMA
    )
    return sets.filter("digest = wanted").select("node", "shingles", "places")


def _compare_candidates(
    docs: DataFrame,
    memberships: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Split the groups into tiles and run the similarity join within each tile."""
    tiled = assign_tiles(memberships, block_shingles)
    assignments = tiled.select(
        "node", "digest", "copies", "member", "mutual", "block", F.inline("tiles")
    )
    sets = _attach_shingle_sets(docs, assignments, shingle_words).select(
        "node", "shingles", F.inline("places")
    )
    tiles = (
        repartition_across_cores(sets, *TILE_KEY)
        .dropDuplicates([*TILE_KEY, "node"])
        .sortWithinPartitions(*TILE_KEY, "node")
    )
    return map_batches(
        tiles, partial(_join_tiles, threshold=threshold), LINK_COUNTS_SCHEMA
    )


def _count_links(
    docs: DataFrame,
    memberships: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Count the links in each group, using the cores of oversized groups and pairwise comparison for the rest."""
    oversized_groups = find_oversized_groups(memberships, block_shingles)
    if not oversized_groups.n_rows:
        return _compare_candidates(
            docs, memberships, shingle_words, threshold, block_shingles
        )
    candidates = stage(
        docs.join(
            memberships.selectExpr("node as doc_id").hint("merge"),
            "doc_id",
            "left_semi",
        )
    ).frame
    oversized_memberships = join_groups(
        memberships.select("group", "node", "digest", "copies", "member"),
        oversized_groups,
        ["group"],
        "node",
    )
    sets = stage(
        _attach_shingle_sets(candidates, oversized_memberships, shingle_words)
    ).frame
    core = stage(
        select_core_memberships(
            sets.select("node", "shingles", F.inline("places")), threshold
        )
    ).frame
    remaining = stage(get_remaining_memberships(memberships, core)).frame
    return count_core_links(core).unionByName(
        _compare_candidates(
            candidates, remaining, shingle_words, threshold, block_shingles
        )
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link the documents (``doc_id``, ``text``) whose shingle sets have a Jaccard index of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Shingles are compared by 64-bit hash. The threshold is inclusive,
    rounded to six decimals and evaluated in integer arithmetic. There are no false negatives.
    ``block_shingles`` bounds task memory and does not affect the result.

    Returns one row per ``doc_id``, with ``n_shingles``, the lowest id in its connected component as
    ``component_id``, and the number of other directly linked documents as ``n_links``.

    Null texts and texts without words are never linked. Texts are never truncated. Rows with a null
    id are dropped. Rows that share an id are treated as one document, whose shingle set is chosen by
    hash. Other columns are ignored; empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1."
        )
    min_jaccard = Fraction(round(threshold * 10**6), 10**6)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        F.col("doc_id").isNotNull()
    )

    sample_fn = partial(
        _sample_shingles, shingle_words=shingle_words, threshold=min_jaccard
    )
    samples = stage(
        map_text_column(
            docs, sample_fn, f"n_shingles long, in_common int, {SET_SCHEMA}"
        )
    ).frame
    class_keys = ["digest", "n_shingles", "in_common"]
    deduplicated = samples.groupBy("doc_id").agg(
        F.max(F.struct(*class_keys)).alias("set")
    )
    members = stage(deduplicated.select("doc_id", "set.*")).frame
    equal_sets = members.filter("n_shingles > 0").groupBy(*class_keys)
    classes = stage(
        equal_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_rows"))
    ).frame

    memberships = stage(
        _assign_candidate_groups(
            stage(_compute_prefixes(samples, classes)).frame, min_jaccard
        )
    ).frame
    link_counts = stage(
        _count_links(docs, memberships, shingle_words, min_jaccard, block_shingles)
    ).frame
    labels = label_classes(
        classes.select("digest", "node", "n_rows"),
        find_components(link_counts),
        link_counts,
    )
    return join_groups(
        members, stage_groups(labels), ["digest"], "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the lowest id in each ``jaccard_join`` component, preserving all columns.

    Rows with a null id or no words are never linked, so they are always kept.
    """
    duplicate_ids = (
        jaccard_join(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return (
        with_row_struct(docs, "doc_id")
        .join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .select("row.*")
    )
