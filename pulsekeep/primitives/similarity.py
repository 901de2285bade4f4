"""An exact set-similarity self-join that never joins on a single frequent token.

Each `owner` identifies a set of tokens. The `crowd` column is a token's frequency (the number of
sets containing it), and `crowded` counts a set's frequent tokens. Candidates come from two joins.

- Sets are joined on each rare token, which yields only a few candidates per set.
- Sets that share only frequent tokens are joined on *pairs* of them, which are far more selective.
  A set that needs n shared tokens can skip nearly n of its most frequent ones (prefix filtering,
  Chaudhuri et al., ICDE 2006). The smaller set of a pair must share a larger fraction of its tokens,
  so it is included only if a set of the same size could match it. Tokens that occur in every set
  therefore generate candidates only when they make up most of a match.

Shared frequent tokens are counted afterwards, for the candidates that can still reach the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import bucket_index
from pulsekeep.primitives.components import find_connected_components
from pulsekeep.primitives.joins import grid_join, lookup, union_all
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    RowCountChunking,
    add_running_aggregates,
)
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

_OWNER_COLUMNS = ("owner", "size", "crowded")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match thresholds: at least `min_shared` shared tokens and `min_percent` percent Jaccard similarity.

    `max_crowd` is the highest frequency at which a token counts as rare; it does not affect the result.
    Joining on token pairs requires a `min_shared` of at least two.
    """

    min_shared: int
    min_percent: int
    max_crowd: int = 50

    def needed(self, sizes: Column) -> Column:
        """Return the minimum overlap for two sets whose sizes sum to `sizes`."""
        return self._at_least(sizes, 100 + self.min_percent)

    def needed_by_any(self, size: Column) -> Column:
        """Return the minimum overlap for a set of `size` to match any set, even one of its subsets."""
        return self._at_least(size, 100)

    def is_crowded(self) -> Column:
        return (F.col("crowd") > max(self.max_crowd, 1)) & F.lit(self.min_shared >= 2)

    def _at_least(self, size: Column, denominator: int) -> Column:
        jaccard_overlap = bucket_index(
            size * self.min_percent + denominator - 1, denominator
        )
        return F.greatest(F.lit(self.min_shared), jaccard_overlap)


def find_similar_pairs(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the pairs of owners whose token sets meet the similarity thresholds.

    `members_df` has distinct rows of `owner` and `token`. The result has `owner_a` < `owner_b`,
    `shared` (intersection size) and `either` (union size).
    """
    members_df = checkpoint(members_df)
    return _SimilaritySearch(
        members_df, _compute_set_sizes(members_df), config
    ).all_matches()


def find_similar_groups(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each `node` to `root`, the minimum owner in its connected component of the match graph.

    Sets of equal size that differ only in tokens unique to them match the same sets, so they are
    deduplicated to one representative. The search then looks only for enough matches to connect
    each component, which avoids enumerating every pair in a clique.
    """
    members_df = checkpoint(members_df)
    tokens_df, owners_df = _profile(members_df, _compute_set_sizes(members_df), config)
    digest_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "token")) for seed in range(2)]
    signatures_df = checkpoint(
        tokens_df.groupBy("owner")
        .agg(
            F.count("*").alias("shareable"),
            F.concat_ws(" ", *digest_parts).alias("digest"),
        )
        .join(owners_df, "owner")
    )
    signature_cols = ["size", "shareable", "digest"]
    dedup_map_df = checkpoint(
        lookup(
            signatures_df,
            signatures_df.groupBy(signature_cols).agg(F.min("owner").alias("low")),
            signature_cols,
        )
    )
    representatives_df = dedup_map_df.filter(F.col("owner") == F.col("low")).select(
        "owner", "size"
    )

    representative_tokens_df = lookup(
        tokens_df.select("owner", "token"),
        representatives_df.select("owner"),
        ["owner"],
        "semi",
    )
    edges_df = checkpoint(
        _SimilaritySearch(
            representative_tokens_df, representatives_df, config
        ).spanning_links()
    )
    matched_owners_df = edges_df.select(
        F.explode(F.array("owner_a", "owner_b")).alias("low")
    ).distinct()
    matches_representative = F.col("shareable") >= config.needed(2 * F.col("size"))
    duplicates_df = lookup(
        dedup_map_df,
        matched_owners_df.withColumn("linked", F.lit(True)),
        ["low"],
        "left",
    ).filter(
        (F.col("owner") != F.col("low")) & (matches_representative | F.col("linked"))
    )
    return find_connected_components(
        duplicates_df.select("low", F.col("owner").alias("high")).union(edges_df)
    )


def _compute_set_sizes(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("owner").agg(F.count("*").alias("size"))


def _profile(
    members_df: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose token is in multiple sets, and each set's size and frequent-token count."""
    frequencies_df = (
        members_df.groupBy("token")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    tokens_df = checkpoint(lookup(members_df, frequencies_df, ["token"]))
    frequent_counts_df = tokens_df.groupBy("owner").agg(
        F.count_if(config.is_crowded()).alias("crowded")
    )
    return tokens_df, sizes.join(frequent_counts_df, "owner")


class _SimilaritySearch:
    """Generates candidate pairs and verifies them by exact overlap count."""

    def __init__(
        self, members_df: DataFrame, sizes: DataFrame, config: SimilarityConfig
    ) -> None:
        tokens_df, owners_df = _profile(members_df, sizes, config)
        can_match_on_frequent = config.is_crowded() & (
            F.col("crowded") >= config.needed(2 * F.col("size"))
        )
        tokens_df, metrics = checkpoint_and_measure(
            lookup(tokens_df, owners_df, ["owner"]),
            leads=F.count_if(can_match_on_frequent),
        )
        rare_tokens_df = tokens_df.filter(~config.is_crowded())
        self._overlap = config
        self._crowded = tokens_df.filter(config.is_crowded())
        self._calm_meetings = _meetings(rare_tokens_df, rare_tokens_df).withColumn(
            "shared", F.lit(1)
        )
        self._crowds_can_match = metrics["leads"] > 0

    def all_matches(self) -> DataFrame:
        if not self._crowds_can_match:
            return self._matches(self._calm_meetings)
        token_pair_candidates_df = _find_token_pair_candidates(
            *_build_token_pairs(self._crowded, self._overlap)
        )
        return self._matches(self._calm_meetings, token_pair_candidates_df)

    def spanning_links(self) -> DataFrame:
        """Return edges (`owner_a` < `owner_b`) with the same connected components as all matches.

        For each token pair, sets are first compared only with the smallest set containing it, which
        is the easiest to match. That is enough to connect a clique. Sets left outside the token
        pair's largest component are then compared with all the others.
        """
        edge_cols = ["owner_a", "owner_b"]
        if not self._crowds_can_match:
            return self.all_matches().select(edge_cols)
        smaller, larger = _build_token_pairs(self._crowded, self._overlap)
        pivot_order = F.struct("size", -F.col("crowded"), "owner")
        pivots_df = smaller.groupBy("token").agg(
            F.min_by(F.struct(*_OWNER_COLUMNS), pivot_order).alias("centre")
        )
        pivot_candidates_df = _find_token_pair_candidates(
            checkpoint(pivots_df.select("token", "centre.*")), larger
        )
        components_df = find_connected_components(
            self._matches(self._calm_meetings, pivot_candidates_df)
            .select(edge_cols)
            .toDF("low", "high")
        )
        root_edges_df = components_df.select("root", "node").toDF(*edge_cols)

        smaller, larger = _flag_outside_largest_group(smaller, larger, components_df)
        if smaller.union(larger).filter("stray").isEmpty():
            return root_edges_df
        remaining_matches_df = self._matches(
            _find_token_pair_candidates(smaller.filter("stray"), larger),
            _find_token_pair_candidates(
                smaller.filter("NOT stray"), larger.filter("stray")
            ),
        )
        return root_edges_df.union(remaining_matches_df.select(edge_cols))

    def _matches(self, *candidate_dfs: DataFrame) -> DataFrame:
        """Return the candidates that match. Rare tokens count only if the inputs were joined on them."""
        shared = F.col("shared")
        size_sum = F.col("size_a") + F.col("size_b")
        min_overlap = self._overlap.needed(size_sum)
        pair_cols = [name for name in candidate_dfs[0].columns if name != "shared"]
        candidates_df = checkpoint(
            union_all(candidate_dfs)
            .groupBy(pair_cols)
            .agg(F.sum(shared).alias("shared"))
            .filter(shared + F.least("crowded_a", "crowded_b") >= min_overlap)
        )
        return (
            candidates_df.union(
                _find_shared_frequent_tokens(candidates_df, self._crowded)
            )
            .groupBy(pair_cols)
            .agg(F.sum(shared).alias("shared"))
            .filter(shared >= min_overlap)
            .select(
                F.least("owner_a", "owner_b").alias("owner_a"),
                F.greatest("owner_a", "owner_b").alias("owner_b"),
                shared,
                (size_sum - shared).alias("either"),
            )
        )


def _flag_outside_largest_group(
    smaller: DataFrame, larger: DataFrame, components_df: DataFrame
) -> list[DataFrame]:
    """Add a `stray` flag to both sides, true for owners outside the token's largest component."""
    components_df = components_df.toDF("owner", "root")
    sides = [
        lookup(side, components_df, ["owner"], "left").withColumn(
            "root", F.coalesce("root", "owner")
        )
        for side in (smaller, larger)
    ]
    component_sizes_df = union_all(sides).groupBy("token", "root").count()
    largest_df = component_sizes_df.groupBy("token").agg(
        F.max_by("root", F.struct("count", "root")).alias("main")
    )
    is_outside_largest = (F.col("root") != F.col("main")).alias("stray")
    return [
        checkpoint(
            lookup(side, largest_df, ["token"]).select(
                "token", *_OWNER_COLUMNS, is_outside_largest
            )
        )
        for side in sides
    ]


def _find_token_pair_candidates(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join on frequent-token pairs to generate candidates, with `shared` initialized to zero."""
    return _meetings(smaller, larger).withColumn("shared", F.lit(0))


def _meetings(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Return one row per token shared by a set `a` and a set `b` that is at least as large."""
    left_df, right_df = (
        side.select(
            "token", *[F.col(name).alias(f"{name}_{suffix}") for name in _OWNER_COLUMNS]
        )
        for side, suffix in ((smaller, "a"), (larger, "b"))
    )
    is_ordered_pair = "size_a < size_b OR (size_a = size_b AND owner_a < owner_b)"
    return grid_join(left_df, right_df, "token").filter(is_ordered_pair).drop("token")


def _build_token_pairs(
    frequent_tokens_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return token pairs, each hashed to a new `token`, for the smaller and larger sides of the join.

    Tokens are hashed into 2^level buckets and paired within each bucket, which keeps the number of
    pairs proportional to the set size. Of the 2^level + 1 least frequent tokens that a match shares,
    two must fall in the same bucket. The larger set determines the level, so the smaller set emits
    pairs at every level up to the one that would require all of its frequent tokens.
    """
    size = F.col("size")
    level = F.col("level")
    bucket_tokens = F.col("held")
    num_buckets = F.pow(2, level).cast("bigint")
    more_frequent_count = {"above": MergeableAggregate(F.sum, F.lit(1))}
    ranked_df = checkpoint(
        add_running_aggregates(
            frequent_tokens_df,
            ["owner"],
            ["crowd", "token"],
            RowCountChunking(),
            after=more_frequent_count,
        )
    )

    def compute_level(min_overlap: Column) -> Column:
        return F.floor(F.log2(min_overlap / 2))

    def generate_pairs(df: DataFrame, min_overlap: Column) -> DataFrame:
        prefix_df = df.filter(
            F.coalesce("above", F.lit(0)) >= min_overlap - num_buckets - 1
        )
        by_bucket = prefix_df.groupBy(
            *_OWNER_COLUMNS, level, F.pmod(F.xxhash64("token"), num_buckets)
        )
        return (
            checkpoint(
                by_bucket.agg(F.sort_array(F.collect_list("token")).alias("held"))
            )
            .select("*", F.posexplode(bucket_tokens).alias("index", "second"))
            .withColumn("first", F.explode(F.slice(bucket_tokens, 1, F.col("index"))))
            .select(
                *_OWNER_COLUMNS, F.xxhash64(level, "first", "second").alias("token")
            )
        )

    larger_min_overlap = config.needed_by_any(size)
    smaller_min_overlap = config.needed(2 * size)
    levels = F.explode(
        F.sequence(compute_level(larger_min_overlap), compute_level(F.col("crowded")))
    )
    smaller = ranked_df.filter(F.col("crowded") >= smaller_min_overlap).withColumn(
        "level", levels
    )
    larger = ranked_df.filter(F.col("crowded") >= larger_min_overlap).withColumn(
        "level", compute_level(larger_min_overlap)
    )
    return generate_pairs(
        smaller, F.greatest(smaller_min_overlap, 2 * num_buckets)
    ), generate_pairs(larger, larger_min_overlap)


def _find_shared_frequent_tokens(
    candidates_df: DataFrame, frequent_tokens_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and frequent token that both of its sets contain."""
    owner_tokens_df = frequent_tokens_df.select("owner", "token")
    eligible_df = candidates_df.filter(F.least("crowded_a", "crowded_b") > 0)
    return (
        grid_join(eligible_df, owner_tokens_df.toDF("owner_a", "token"), "owner_a")
        .join(owner_tokens_df.toDF("owner_b", "token"), ["owner_b", "token"], "semi")
        .withColumn("shared", F.lit(1))
        .select(candidates_df.columns)
    )
