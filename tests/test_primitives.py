"""Compare the skew-safe primitives with naive reference implementations."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsekeep.primitives import similarity
from pulsekeep.primitives.components import find_connected_components
from pulsekeep.primitives.joins import (
    BROADCAST_LIMIT_SETTING,
    null_safe_join,
    lookup,
    prefilter_by_keys,
)
from pulsekeep.primitives.ordered import (
    SINGLE_CHUNK_SETTING,
    MergeableAggregate,
    RowCountChunking,
    assign_chunks_by_row_count,
    explode_range,
    add_running_aggregates,
)
from pulsekeep.primitives.ranks import histogram_percentile, add_cumulative_counts
from pulsekeep.primitives.runs import find_consecutive_runs
from pulsekeep.primitives.similarity import (
    SimilarityConfig,
    find_similar_groups,
    find_similar_pairs,
)
from pulsekeep.session import overriding
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows

LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    SINGLE_CHUNK_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("chunk", [1, 17, 10_000])
def test_running_aggregates_match_window_functions(spark, keys, chunk):
    rng = random.Random(chunk)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.randrange(-99, 99),
            n,
            rng.choice([None, n]),
        )
        for n in range(400)
    ]
    df = make_df(spark, rows, "key string, time bigint, tie bigint, value bigint")
    window = Window.partitionBy(*keys).orderBy("time", "tie")
    expected_df = df.withColumns(
        {
            "sum": F.sum("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next": F.lead("time").over(window),
        }
    )
    preceding_aggs = {"sum": MergeableAggregate(F.sum, "value")}
    following_aggs = {"next": MergeableAggregate(F.min, "time")}
    with overriding(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            add_running_aggregates(
                df, keys, ["time", "tie"], chunk, preceding_aggs, following_aggs
            ),
            expected_df,
        )


def test_running_aggregates_distribute_hot_key_across_tasks(spark):
    df = spark.range(20_000).withColumn("key", (F.col("id") < 0).cast("string"))
    with overriding(spark, LARGE_DATA_SETTINGS):
        result_df = add_running_aggregates(
            df,
            ["key"],
            ["id"],
            100,
            before={"previous": MergeableAggregate(F.max, "id")},
        )
        assert get_largest_task_share(result_df.filter("previous = id - 1")) < 0.25


def test_explode_range_handles_long_single_value_and_empty_ranges(spark):
    ranges_df = make_df(
        spark, [(-5, 9_000), (10_000, 10_000), (3, 2), (1, None)], "a bigint, b bigint"
    )
    exploded_df = explode_range(ranges_df, "n", F.col("a"), F.col("b"))
    assert collect_sorted_rows(exploded_df, "n") == [
        (n,) for n in [*range(-5, 9_001), 10_000]
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
def test_lookup_matches_null_safe_join(spark, how, settings):
    keys = ["hot"] * 2_000 + [None] * 500 + [str(n) for n in range(3_000)]
    df = make_df(spark, [(key,) for key in keys], "key string").repartition(5)
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("", 4)]
    lookup_rows += [(str(n), n) for n in range(0, 4_000, 2)]
    lookup_df = make_df(spark, lookup_rows, "key string, value bigint")
    with overriding(spark, settings):
        assert_same_rows(
            lookup(df, lookup_df, ["key"], how),
            null_safe_join(df, lookup_df, ["key"], how),
        )


def test_lookup_salts_hot_key_above_broadcast_limit(spark):
    df = spark.range(0, 20_000, numPartitions=8).select((F.col("id") * 0).alias("key"))
    with overriding(spark, LARGE_DATA_SETTINGS):
        assert (
            get_largest_task_share(lookup(df, spark.range(9).toDF("key"), ["key"]))
            <= 0.5
        )


@pytest.mark.parametrize(
    "settings, kept", [({}, [None, "a"]), (LARGE_DATA_SETTINGS, [None, "a", "b"])]
)
def test_prefilter_never_drops_matching_rows(spark, settings, kept):
    df = make_df(spark, [(None,), ("a",), ("b",)], "key string")
    keys_df = make_df(spark, [(None,), ("a",), ("a",), ("c",)], "key string")
    with overriding(spark, settings):
        assert collect_sorted_rows(prefilter_by_keys(df, keys_df, ["key"])) == [
            (key,) for key in kept
        ]
        assert collect_sorted_rows(
            prefilter_by_keys(df, keys_df, ["key"], keys_df.count())
        ) == [(key,) for key in kept]


def test_consecutive_runs_cover_exactly_the_input_values(spark):
    rng = random.Random(1)
    edge_cases = {
        -(2**63),
        2**63 - 1,
        *range(-130, 63),
        *range(65, 128),
        *range(192, 255),
    }
    numbers = edge_cases | set(rng.sample(range(300, 900), 400))
    df = make_df(
        spark, [(None, n) for n in [*numbers, *numbers]], "key string, n bigint"
    )
    runs = collect_sorted_rows(find_consecutive_runs(df, ["key"], "n"), "first", "last")
    assert [n for first, last in runs for n in range(first, last + 1)] == sorted(
        numbers
    )
    assert all(
        first > last + 1 or first % 64 == 0 for (_, last), (first, _) in pairwise(runs)
    )


@pytest.mark.parametrize("chunk", [None, 4])
def test_percentiles_are_exact(spark, chunk):
    values = sorted(random.Random(2).choices(range(-40, 40), k=201))
    grouped = make_df(
        spark, [("k", v) for v in values], "key string, v bigint"
    ).groupBy("key", "v")
    cumulative_df = add_cumulative_counts(grouped.count(), ["key"], "v", chunk)
    percentiles = cumulative_df.agg(
        *[histogram_percentile("v", percent) for percent in (1, 50, 99, 100)]
    ).first()
    assert tuple(percentiles) == (values[2], values[100], values[198], values[200])


def make_members_df(spark, token_sets: dict):
    rows = [(owner, token) for owner, tokens in token_sets.items() for token in tokens]
    return make_df(spark, rows, "owner string, token bigint")


@pytest.mark.parametrize(
    "min_shared, min_percent, max_crowd",
    [
        (3, 10, 999),
        (3, 10, 8),
        (3, 10, 0),
        (3, 40, 0),
        (1, 25, 8),
        (2, 15, 3),
        (5, 0, 20),
    ],
)
def test_similar_pairs_match_brute_force(spark, min_shared, min_percent, max_crowd):
    rng = random.Random(min_shared + max_crowd)
    sample_sizes = [2, 5, 20, 90, 600]
    token_sets = {
        f"m{n:03}": {
            int(rng.paretovariate(0.3)) % 900 for _ in range(rng.choice(sample_sizes))
        }
        for n in range(150)
    }
    overlaps = [
        (a, b, len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b]))
        for a, b in combinations(token_sets, 2)
    ]
    expected = [
        row
        for row in overlaps
        if row[2] >= min_shared and row[2] * 100 >= row[3] * min_percent
    ]
    assert expected
    pairs_df = find_similar_pairs(
        make_members_df(spark, token_sets),
        SimilarityConfig(min_shared, min_percent, max_crowd),
    )
    assert collect_sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("max_crowd", [0, 999])
def test_pairs_at_similarity_threshold_are_found_for_all_set_sizes(spark, max_crowd):
    token_sets = {}
    for overlap in range(3, 40):
        tokens = range(overlap * 1_000, overlap * 1_010)
        token_sets |= {
            f"{overlap:02} large": tokens,
            f"{overlap:02} small": tokens[-overlap:],
        }
    pairs_df = find_similar_pairs(
        make_members_df(spark, token_sets), SimilarityConfig(3, 10, max_crowd)
    )
    assert collect_sorted_rows(pairs_df, "shared", "either") == [
        (n, n * 10) for n in range(3, 40)
    ]


def test_tokens_shared_by_all_owners_are_counted_without_cross_join(spark):
    # A self-join on a token shared by all owners would produce five billion pairs.
    token_sets = {f"m{n:06}": {-1, -2, n // 2} for n in range(100_000)}
    pairs_df = find_similar_pairs(
        make_members_df(spark, token_sets), SimilarityConfig(3, 10)
    )
    assert collect_sorted_rows(pairs_df.groupBy("shared", "either").count()) == [
        (3, 3, 50_000)
    ]


def test_hot_tokens_are_split_without_dropping_or_duplicating_pairs(spark):
    pairs_df = find_similar_pairs(
        make_members_df(spark, {f"m{n}": {1, 2, 3} for n in range(600)}),
        SimilarityConfig(3, 10),
    )
    assert collect_sorted_rows(pairs_df.groupBy("shared", "either").count()) == [
        (3, 3, 600 * 599 // 2)
    ]


@pytest.fixture
def meetings(monkeypatch):
    """Record the output row count of each candidate-pair join."""
    row_counts = []
    original_join = similarity._meetings

    def counting_join(smaller, larger):
        row_counts.append(original_join(smaller, larger).count())
        return original_join(smaller, larger)

    monkeypatch.setattr(similarity, "_meetings", counting_join)
    return row_counts


def make_skewed_members_df(spark, num_owners: int, num_rare_tokens: int, holders: int):
    """Give each owner three hot tokens common to all, plus rare tokens with `holders` owners each."""
    token_index = F.explode(F.sequence(F.lit(-3), F.lit(num_rare_tokens - 1))).alias(
        "place"
    )
    token = F.expr(f"if(place < 0, place, owner div {holders} * 100 + place)")
    indexed_df = spark.range(num_owners).toDF("owner").select("owner", token_index)
    return indexed_df.select("owner", token.alias("token"))


@pytest.mark.parametrize("holders", [1, 2])
def test_a_few_fleet_wide_tokens_generate_no_candidates(spark, meetings, holders):
    pairs_df = find_similar_pairs(
        make_skewed_members_df(spark, 100_000, 17, holders), SimilarityConfig(3, 10)
    )
    assert pairs_df.count() == 50_000 * (holders - 1)
    assert sum(meetings) == 17 * pairs_df.count()


def test_clique_is_grouped_without_enumerating_pairs(spark, meetings):
    roots_df = find_similar_groups(
        make_skewed_members_df(spark, 100_000, 5, holders=1), SimilarityConfig(3, 10)
    )
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [(0, 99_999)]
    assert sum(meetings) == 0


def test_clique_with_distinct_shared_token_sets_is_grouped_without_enumerating_pairs(
    spark, meetings
):
    # Each owner also shares one token with each neighbour. There are 50 million possible pairs.
    token_sets = {f"m{n:05}": {-1, -2, -3, n, n + 1} for n in range(10_000)}
    roots_df = find_similar_groups(
        make_members_df(spark, token_sets), SimilarityConfig(3, 10)
    )
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [("m00000", 9_999)]
    assert sum(meetings) < 5 * len(token_sets)


def test_similar_groups_match_brute_force_connected_components(spark):
    # With so few tokens, most owners are candidates for each other, but few match the smallest
    # owner that has a given token pair.
    rng = random.Random(5)
    token_sets = {
        f"m{n:03}": set(rng.sample(range(16), rng.randint(4, 9))) for n in range(160)
    }
    groups = {owner: {owner} for owner in token_sets}
    for a, b in combinations(token_sets, 2):
        if 100 * len(token_sets[a] & token_sets[b]) >= 65 * len(
            token_sets[a] | token_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (owner, min(group)) for owner, group in groups.items() if owner != min(group)
    ]
    assert len({root for _, root in expected}) > 5
    assert (
        collect_sorted_rows(
            find_similar_groups(
                make_members_df(spark, token_sets), SimilarityConfig(3, 65, 0)
            )
        )
        == expected
    )


def test_equivalent_owners_below_threshold_are_grouped_through_common_match(spark):
    def make_equivalent_owners(prefix, shared_tokens, first_token):
        return {
            f"{prefix}{n}": {
                *shared_tokens,
                *range(first_token + 20 * n, first_token + 20 * n + 17),
            }
            for n in range(2)
        }

    token_sets = {
        **make_equivalent_owners("a", (1, 2, 3), 100),
        **make_equivalent_owners("b", (4, 5, 6), 200),
        "c": {1, 2, 3},
    }
    assert collect_sorted_rows(
        find_similar_groups(make_members_df(spark, token_sets), SimilarityConfig(3, 10))
    ) == [("a1", "a0"), ("c", "a0")]


@pytest.mark.parametrize("hot_rows", [5_000, 50_000])
def test_chunk_size_stays_bounded_as_hot_key_grows(spark, hot_rows):
    key = F.when(F.col("id") >= hot_rows, F.col("id") % 10)
    df = spark.range(hot_rows + 100).withColumns({"key": key, "time": F.lit(0)})
    chunk_sizes_df = (
        assign_chunks_by_row_count(df, ["key"], ["time", "id"], 1_000)
        .groupBy("key", "_chunk")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 1_500
    result_df = add_running_aggregates(
        df,
        ["key"],
        ["time", "id"],
        RowCountChunking(1_000),
        {"previous": MergeableAggregate(F.max, "id")},
    )
    previous_id = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(result_df, df.withColumn("previous", previous_id))


def test_connected_components_of_long_shuffled_chain_clique_and_star(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(leaf, 300) for leaf in range(200, 210)]
    edges = [*pairwise(chain), *combinations(range(100, 106), 2), *star]
    edges_df = make_df(
        spark, [sorted(edge) for edge in edges * 2], "low bigint, high bigint"
    )
    non_root_nodes = sorted({node for edge in edges for node in edge} - {0, 100, 200})
    assert collect_sorted_rows(find_connected_components(edges_df)) == [
        (n, min(n // 100, 2) * 100) for n in non_root_nodes
    ]
