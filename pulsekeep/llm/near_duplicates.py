"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, FOCS 2006).

Each text gets m small collections of min-hashes, and every pair of collections forms the key of one
hash table. This yields m(m-1)/2 tables from about the square root of the number of min-hashes that
independent bands would need. Texts in the same bucket are candidate pairs, and a pair becomes an
edge in the similarity graph once it is verified on the full shingle sets.

Buckets can be very large, so their pairs are never fully enumerated. Texts with identical word
sequences are deduplicated first. Each member is then compared only with its bucket's centre, which
resolves a group of near duplicates in linear time. The few outliers (`stray` rows) left outside the
bucket's largest component are compared with all other members, in tiles of bounded size and using
prefilters that have no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import list_array
from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns, map_blocks
from pulsekeep.llm.columns import text_bytes
from pulsekeep.llm.shingles import PARITY_WORDS, ShingleSets, overlaps
from pulsekeep.primitives.components import find_connected_components
from pulsekeep.primitives.joins import lookup, prefilter_by_keys
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

# The id columns of a candidate pair. A centre is the `partner` of its whole group, so that skewed key
# is joined last, when the rows are wide enough for Spark's skew join to detect and split it.
_PAIR_COLUMNS = ("member", "partner")


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH search parameters.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent`. A pair exactly at the threshold shares no bucket with probability at most
    `miss_probability`. A task compares about `tile_rows` outliers with as many members at a time.
    """

    min_percent: int = 80
    shingle_words: int = 5
    hashes_per_collection: int = 3
    miss_probability: float = 1e-5
    tile_rows: int = 128

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and self.miss_probability > 0):
            raise ValueError(
                "min_percent must be from 1 to 100, and miss_probability above 0"
            )

    @property
    def collections(self) -> int:
        """The minimum collection count for which fewer than two collide with at most `miss_probability`."""
        collision_prob = (self.min_percent / 100) ** self.hashes_per_collection
        miss_probs = (
            (m, (1 - collision_prob) ** (m - 1) * (1 + (m - 1) * collision_prob))
            for m in count(2)
        )
        return next(
            m for m, miss_prob in miss_probs if miss_prob <= self.miss_probability
        )


def group_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words match nothing. Rows with a null id also match nothing; they are
    kept and have a null component. Rows that share an id form one node with the edges of all their
    texts, and each gets an output row. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    sketches = checkpoint(_compute_sketches(texts, banding))
    nodes, exact_edges = _deduplicate_exact_texts(sketches)
    members = checkpoint(_find_bucket_members(nodes))

    centre_pairs = members.filter(F.col("doc_id") != F.col("centre")).select(
        "doc_id", "centre"
    )
    centre_pairs = _prefilter_pairs(
        centre_pairs.toDF(*_PAIR_COLUMNS).distinct(), nodes, banding
    )
    components = find_connected_components(
        _confirm(centre_pairs, texts, banding).union(exact_edges)
    )
    new_edges = _confirm(
        _find_unconnected_pairs(members, components, nodes, texts, banding),
        texts,
        banding,
    )
    if not new_edges.isEmpty():
        components = find_connected_components(
            components.select(*_ordered_pair("node", "root")).union(new_edges)
        )
    return _with_component_ids(sketches, components).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, preserving all columns.

    If several rows share a kept id, the one whose text sorts first is retained. Rows with a null id
    are always retained.
    """
    groups = group_near_duplicates(docs, banding).filter(F.col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    flagged_ids, metrics = checkpoint_and_measure(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    unique_docs = lookup(docs, flagged_ids.select("doc_id"), ["doc_id"], "anti")
    if not metrics["repeated"]:
        return unique_docs
    duplicate_id_docs = lookup(
        docs, flagged_ids.filter("kept").select("doc_id"), ["doc_id"], "semi"
    )
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sort_key).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _ordered_pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("low"), F.greatest(one, other).alias("high")


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
        "node", "root"
    )


def _join_aggregate(rows: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Join rows to their aggregate, which must be checkpointed for Spark to split a skewed key."""
    return rows.join(checkpoint(aggregate_df), key)


def _compute_sketches(texts: DataFrame, banding: LshConfig) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return list_array(matrix.ravel(), np.full(*matrix.shape))

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        shingle_sets = ShingleSets(batch["text"], banding.shingle_words)
        hashes = shingle_sets.hashes()
        half_keys = shingle_sets.half_keys(
            hashes, banding.collections, banding.hashes_per_collection
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "halves": to_list_array(half_keys),
            "parity": to_list_array(shingle_sets.parities(hashes)),
        }

    array_fields = "halves array<bigint>, parity array<bigint>"
    return map_blocks(
        texts,
        sketch_batch,
        f"doc_id bigint, n_shingles bigint, digest binary, {array_fields}",
    )


def _deduplicate_exact_texts(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch with the lowest id per word sequence, and edges from its duplicates to it."""
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    first_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    with_first_id = checkpoint(_join_aggregate(eligible, first_ids, "digest"))
    is_first = F.col("doc_id") == F.col("first_id")
    exact_edges = with_first_id.filter(~is_first).select(
        *_ordered_pair("doc_id", "first_id")
    )
    return with_first_id.filter(is_first), exact_edges


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with more than one member, with its `size` and `centre`.

    A bucket key collides only if both its half keys do, so only shared half keys are paired. The
    centre is the member whose half keys are most frequent, which among near duplicates is the one
    closest to the original text.
    """
    node_columns = ["doc_id", "digest", "n_shingles"]
    half_keys = nodes.select(*node_columns, F.explode("halves").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter(F.col("count") > 1)
    by_node = _join_aggregate(half_keys, shared_half_keys, "half").groupBy(node_columns)
    scored_nodes = by_node.agg(
        F.array_sort(F.collect_set("half")).alias("halves"),
        F.sum("count").alias("popularity"),
    )

    def build_bucket_keys(half_key: Column, index: Column) -> Column:
        subsequent_keys = F.slice("halves", index + 2, F.size("halves"))
        return F.transform(subsequent_keys, lambda other: F.xxhash64(half_key, other))

    bucket_key = F.explode(F.flatten(F.transform("halves", build_bucket_keys)))
    entries = checkpoint(scored_nodes).select(
        bucket_key.alias("bucket"), "doc_id", "n_shingles", "popularity"
    )
    centre = F.min_by("doc_id", F.struct(-F.col("popularity"), "doc_id"))
    buckets = entries.groupBy("bucket").agg(
        centre.alias("centre"), F.count("*").alias("size")
    )
    return _join_aggregate(
        entries.drop("popularity"), buckets.filter(F.col("size") > 1), "bucket"
    )


def _select_profiles(nodes: DataFrame) -> DataFrame:
    return nodes.select("doc_id", F.struct("n_shingles", "parity").alias("profile"))


def _may_be_similar(one: Column, other: Column, banding: LshConfig) -> Column:
    """Return false only if the two profiles prove that the similarity is below the threshold."""
    hamming_distance = sum(
        F.bit_count(one["parity"][word].bitwiseXOR(other["parity"][word]))
        for word in range(PARITY_WORDS)
    )
    min_difference = F.greatest(
        hamming_distance, F.abs(one["n_shingles"] - other["n_shingles"])
    )
    total_shingles = one["n_shingles"] + other["n_shingles"]
    return (100 + banding.min_percent) * min_difference <= (
        100 - banding.min_percent
    ) * total_shingles


def _prefilter_pairs(
    pairs: DataFrame, nodes: DataFrame, banding: LshConfig
) -> DataFrame:
    for id_column in _PAIR_COLUMNS:
        pairs = pairs.join(
            _select_profiles(nodes).toDF(id_column, f"{id_column}_profile"), id_column
        )
    is_candidate = _may_be_similar(
        F.col("member_profile"), F.col("partner_profile"), banding
    )
    return pairs.filter(is_candidate).select(*_PAIR_COLUMNS)


def _confirm(pairs: DataFrame, texts: DataFrame, banding: LshConfig) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return matches as `low` and `high`."""
    pairs, metrics = checkpoint_and_measure(pairs, pairs=F.count("*"))
    if not metrics["pairs"]:
        return pairs.toDF("low", "high")
    candidate_ids = pairs.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("doc_id"))
    candidate_texts = checkpoint(prefilter_by_keys(texts, candidate_ids, ["doc_id"]))
    for id_column in _PAIR_COLUMNS:
        pairs = pairs.join(
            candidate_texts.toDF(id_column, f"{id_column}_text"), id_column
        )
    compute_overlaps = partial(overlaps, width=banding.shingle_words)
    text_columns = [F.col(f"{id_column}_text") for id_column in _PAIR_COLUMNS]
    overlap_df = with_batch_columns(
        pairs, text_columns, compute_overlaps, "intersection bigint, union bigint"
    )
    is_similar = 100 * F.col("intersection") >= banding.min_percent * F.col("union")
    return checkpoint(
        overlap_df.filter(is_similar & (F.col("union") > 0)).select(
            *_ordered_pair(*_PAIR_COLUMNS)
        )
    )


def _find_unconnected_pairs(
    members: DataFrame,
    components: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    banding: LshConfig,
) -> DataFrame:
    """Return the candidate pairs within each bucket that are not yet connected in `components`."""
    assigned = _with_component_ids(members.filter(F.col("size") > 2), components)
    is_oversized = F.col("size") > banding.tile_rows
    unresolved, metrics = checkpoint_and_measure(
        _find_unresolved_buckets(assigned), rows=F.count_if(is_oversized)
    )
    if metrics["rows"]:
        oversized_bucket_docs = (
            unresolved.filter(is_oversized).select("doc_id").distinct()
        )
        exclusive_counts = _count_exclusive_shingles(
            lookup(texts, oversized_bucket_docs, ["doc_id"], "semi"), banding
        )
        needs_check = is_oversized & F.col("stray")
        matchable = _drop_unmatchable_docs(
            unresolved.filter(needs_check), exclusive_counts, banding
        )
        unresolved = checkpoint(
            _find_unresolved_buckets(unresolved.filter(~needs_check).union(matchable))
        )
    return _compare_in_tiles(
        unresolved.join(_select_profiles(nodes), "doc_id"), banding
    )


def _find_unresolved_buckets(assigned: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; `stray` flags those outside the largest component."""
    component_stats = assigned.groupBy("bucket", "component_id").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.min("smallest").alias("smallest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
    )
    members = assigned.select("bucket", "doc_id", "n_shingles", "component_id")
    joined = _join_aggregate(
        members, bucket_stats.filter(F.col("strays") > 0), "bucket"
    )
    return joined.withColumn("stray", F.col("component_id") != F.col("largest")).drop(
        "largest"
    )


def _drop_unmatchable_docs(
    outliers: DataFrame, exclusive_counts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Drop outliers that have too many exclusive shingles to match any member of their bucket.

    The similarity upper bound assumes that a text shares all its remaining shingles with a partner
    no smaller than the bucket's smallest member. This prunes heavily edited copies and texts that
    have only a passage in common.
    """
    max_shared = F.col("n_shingles") - F.col("own")
    can_match = 100 * max_shared >= banding.min_percent * (
        F.col("own") + F.greatest("smallest", max_shared)
    )
    joined = outliers.join(exclusive_counts, "doc_id", "left").fillna(0, ["own"])
    return checkpoint(joined.filter(can_match).select(outliers.columns))


def _count_exclusive_shingles(texts: DataFrame, banding: LshConfig) -> DataFrame:
    """Count, as `own`, each document's shingles found nowhere else in `texts`. Skip duplicate ids."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        shingle_sets = ShingleSets(batch["text"], banding.shingle_words)
        shingles, first_indices, doc_counts = np.unique(
            shingle_sets.hashes(), return_index=True, return_counts=True
        )
        doc_ids = batch["doc_id"].take(shingle_sets.owner[first_indices])
        yield {
            "shingle": shingles.view(np.int64),
            "doc_id": doc_ids,
            "holders": doc_counts,
        }

    partial_counts = map_blocks(
        texts, count_doc_frequencies, "shingle bigint, doc_id bigint, holders bigint"
    )
    sole_doc_id = F.when(F.sum("holders") == 1, F.min("doc_id")).alias("doc_id")
    exclusive_shingles = partial_counts.groupBy("shingle").agg(sole_doc_id).dropna()
    duplicate_ids = texts.groupBy("doc_id").count().filter(F.col("count") > 1)
    exclusive_counts = exclusive_shingles.groupBy("doc_id").agg(
        F.count("*").alias("own")
    )
    return exclusive_counts.join(duplicate_ids, "doc_id", "anti")


def _compare_in_tiles(members: DataFrame, banding: LshConfig) -> DataFrame:
    """Compare outliers with all members, tiling each bucket to distribute the work across tasks."""
    tile_counts = {
        "row": F.ceil(F.col("strays") / banding.tile_rows),
        "column": F.ceil(F.col("size") / banding.tile_rows),
    }

    def assign_tiles(df: DataFrame, alias: str, one: str, every: str) -> DataFrame:
        return df.select(
            "bucket",
            F.pmod(F.xxhash64("doc_id"), tile_counts[one]).alias(one),
            F.explode(F.sequence(F.lit(0), tile_counts[every] - 1)).alias(every),
            F.struct("doc_id", "component_id", "stray", "profile").alias(alias),
        )

    tiled_outliers = assign_tiles(
        members.filter("stray"), "a", one="row", every="column"
    )
    tiled_members = assign_tiles(members, "b", one="column", every="row")
    is_canonical_pair = ~F.col("b.stray") | (
        F.col("a.component_id") < F.col("b.component_id")
    )
    return (
        tiled_outliers.join(tiled_members, ["bucket", "row", "column"])
        .filter(
            is_canonical_pair
            & _may_be_similar(F.col("a.profile"), F.col("b.profile"), banding)
        )
        .select(*_ordered_pair("a.doc_id", "b.doc_id"))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
