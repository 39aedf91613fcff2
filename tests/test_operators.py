"""Test generic operators against brute-force results, with low limits so small inputs cover every code path."""

import itertools
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, lowest_linked
from tests.builders import collect_sorted_tuples
from tests.shuffles import record_shuffles
from tianguis.operators.components import connected_components
from tianguis.operators.cooccurrence import co_occurrence
from tianguis.operators.cosine import most_similar
from tianguis.operators.edits import (
    letter_parity,
    one_edit_keys,
    parity_allows_one_edit,
    join_within_two_edits,
)
from tianguis.operators.joins import join_groups, join_lookup, stage_groups
from tianguis.operators.ranking import exact_median, with_running_total
from tianguis.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    stage_lookup,
    shared_folder,
    stage,
)
from tianguis.operators.text_match import LITERAL, WILDCARD, texts_containing


def random_texts(seed, alphabet, lengths, n):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)}
    )


def make_string_df(spark, column_name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column_name} string")


def test_stage_collects_metrics_and_uses_configured_checkpoint_dir(spark):
    df = spark.range(100).select(
        "id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id", "id").alias("ids")
    )
    staged = stage(df, highest=F.max("id"))
    assert (staged.n_rows, staged.facts, staged.frame.count()) == (
        100,
        {"highest": 99},
        100,
    )
    assert 100_000 < staged.n_bytes < 110_000
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_stage_does_not_break_models_with_training_summary(spark):
    df = spark.range(20).select(
        array_to_vector(F.array(F.col("id") * 1.0)).alias("features"),
        F.expr("id % 2 label"),
    )
    df = stage(df).frame
    assert len(LogisticRegression(maxIter=1).fit(df).transform(df).collect()) == 20


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_threshold(
    spark, configure, capsys, limit, join
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    spark.range(10**9).join(stage_lookup(spark.range(1000)), "id").explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_distributes_skewed_key_across_partitions(spark, as_if_large, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(0, 9000, numPartitions=32).withColumn("key", join_key)
    lookup_df = spark.range(400).select(
        (F.col("id") / 2).cast("long").alias("key"), F.col("id").alias("value")
    )
    joined_df = join_lookup(df, stage(lookup_df), ["key"], how, rows_per_key=100)
    expected = collect_sorted_tuples(df.join(lookup_df, "key", how))
    assert collect_sorted_tuples(joined_df) == expected
    assert max(
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ) < 0.3 * len(expected)


def test_skew_detection_does_not_shuffle_one_row_per_key(spark, as_if_large):
    df = spark.range(0, 1_000_000, numPartitions=2).selectExpr("id * 7 % 1000000 AS id")
    staged_lookup = stage(spark.range(3))
    with record_shuffles() as shuffles:
        joined_df = join_lookup(df, staged_lookup, ["id"])
    assert sum(shuffle.n_rows for shuffle in shuffles) < 100_000
    assert collect_sorted_tuples(joined_df) == [(0,), (1,), (2,)]


def test_join_groups_uses_group_sizes_to_split_skewed_key_in_single_partition(
    spark, as_if_large
):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id", "int(if(id % 3 = 0, 7, id)) AS key"
    )
    group_sizes_df = df.groupBy(F.col("key").cast("long").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    joined_df = join_groups(df, stage_groups(group_sizes_df), ["key"], "id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(group_sizes_df, "key")
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 0.25 * 9000
    )


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("rule", [WILDCARD, LITERAL], ids=["wildcard", "literal"])
def test_text_match_returns_each_matching_pair_once(spark, configure, rule, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    alphabet = "AAAABÑ🌮%_\\.$\n "
    texts = random_texts(1, alphabet, range(25), 300)
    patterns = sorted(
        {
            *random_texts(2, alphabet, range(6), 200),
            *(text[2:20] for text in texts[::10]),
        }
    )

    def contains(text, pattern):
        wildcard_to_regex = {"%": ".*", "_": "."} if rule.wildcards else {}
        return re.search(
            "".join(wildcard_to_regex.get(char, re.escape(char)) for char in pattern),
            text,
            re.DOTALL,
        )

    result_df = texts_containing(
        make_string_df(spark, "text", texts),
        "text",
        make_string_df(spark, "needle", patterns * 2),
        rule,
    )
    assert collect_sorted_tuples(result_df) == [
        pair for pair in itertools.product(texts, patterns) if contains(*pair)
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    texts_df = make_string_df(spark, "text", ["A" * 2000, "A" * 2000 + "B"])
    result_df = texts_containing(
        texts_df, "text", make_string_df(spark, "needle", ["AA%" * 40 + "B"]), WILDCARD
    )
    assert [len(row.text) for row in result_df.collect()] == [2001]


def test_running_total_and_lead_span_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice([0, 0, 0, rng.randrange(50)]), pos, rng.randrange(5))
        for pos in range(1000)
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        totals = itertools.accumulate(weight for _, _, weight in group)
        next_positions = [pos for _, pos, _ in group[1:]] + [None]
        expected += [
            (*row, total, next_pos)
            for row, total, next_pos in zip(group, totals, next_positions)
        ]
    df = spark.createDataFrame(rows, "key int, at int, weight int")
    assert (
        collect_sorted_tuples(
            with_running_total(df, ["key"], ["at"], F.col("weight"), "total", lead="at")
        )
        == expected
    )


def test_exact_median(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(size // 2 + 3)) for _ in range(size)]
        for size in (*range(1, 30), 1000, 1001)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key int, v double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted_tuples(exact_median(df, ["key"], "v")) == expected


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_path_star_and_sparse_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(300), 300))) + [
        (1200, leaf) for leaf in range(1000, 1200)
    ]
    edges += [tuple(rng.sample(range(-300, 0), 2)) for _ in range(150)]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), edges_per_task
    )
    assert collect_sorted_tuples(result_df) == sorted(
        lowest_linked(itertools.chain(*edges), edges).items()
    )


def test_co_occurrence_across_item_tiles_and_basket_ranges(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(2), rng.choice([5, rng.randrange(-70, 140)]), rng.randrange(40))
        for _ in range(1500)
    ]
    baskets = defaultdict(set)
    for shop, basket, item in rows:
        baskets[item].add((shop, basket))
    expected = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a]), len(baskets[b]))
        for a, b in itertools.combinations(sorted(baskets), 2)
        if baskets[a] & baskets[b]
    ]
    df = spark.createDataFrame(rows, "shop int, basket int, item int")
    assert (
        collect_sorted_tuples(
            co_occurrence(df, "item", "basket", ["shop"], items_per_tile=7)
        )
        == expected
    )


def test_most_similar_across_blocks_with_many_ties(spark):
    rng = random.Random(0)
    profiles = {
        key: Counter(rng.choices("abcdefg", k=rng.randint(1, 4))) for key in range(120)
    }
    profiles[500] = Counter({f"rare{i}": 1 for i in range(2500)})
    profiles[501] = Counter(["rare7", "rare2400"])

    def cosine_similarity(p, q):
        return round(
            sum(p[f] * q[f] for f in p)
            / math.hypot(*p.values())
            / math.hypot(*q.values()),
            9,
        )

    expected = []
    for key, profile in profiles.items():
        ranked = sorted(
            (-cosine_similarity(profile, profiles[other]), other)
            for other in profiles
            if other != key
        )
        expected += [
            (key, rank, other, -score)
            for rank, (score, other) in enumerate(ranked[:3], 1)
            if score
        ]
    rows = [
        (key, *entry) for key, profile in profiles.items() for entry in profile.items()
    ]
    result_df = most_similar(
        spark.createDataFrame(rows, "id int, feature string, weight long"),
        3,
        profiles_per_block=25,
    )
    assert (
        collect_sorted_tuples(result_df, "id", "rank", "other_id", "similarity")
        == expected
    )


def test_one_edit_prefilters_have_no_false_negatives(spark):
    texts = random_texts(0, "AÑ🌮", range(1, 7), 150)
    pairs_df = spark.createDataFrame(
        list(itertools.product(texts, texts)), "a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    matches_df = (
        pairs_df.filter(parity_allows_one_edit(letter_parity(a), letter_parity(b)))
        .filter(F.arrays_overlap(one_edit_keys(a), one_edit_keys(b)))
        .filter(F.levenshtein(a, b, 1) == 1)
    )
    assert collect_sorted_tuples(matches_df) == [
        pair for pair in itertools.product(texts, texts) if edit_distance(*pair) == 1
    ]


def test_two_edit_join_on_short_and_long_words(spark):
    rng = random.Random(0)

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "A", "B", "C"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word or "A"

    queries = random_texts(1, "ABC", range(1, 22), 70)
    vocabulary = sorted({add_typos(word) for word in queries * 6})
    result_df = join_within_two_edits(
        make_string_df(spark, "query", queries),
        "query",
        make_string_df(spark, "entry", vocabulary),
        "entry",
    )
    pairs = (
        (*pair, edit_distance(*pair)) for pair in itertools.product(queries, vocabulary)
    )
    assert collect_sorted_tuples(result_df) == [pair for pair in pairs if pair[2] <= 2]
