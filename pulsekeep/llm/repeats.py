"""Exact substring deduplication across documents, using distributed suffix arrays.

A corpus-wide suffix array does not fit in one task, so windows are partitioned into buckets by
anchor. Identical windows have the same anchor and therefore land in the same bucket:

1. Shuffle only the anchors to find those that occur in more than one document.
2. Shuffle the text segments with those anchors to their buckets. Each bucket builds a suffix array
   of its segments; adjacent suffixes with a long enough common prefix are duplicate windows.
3. Join the duplicate spans back to their documents and remove them from all but the earliest one.

To limit skew and shuffle size, identical texts are deduplicated up front, identical segments are
deduplicated within each block, and windows with a very common anchor are partitioned individually
by a hash of their full content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.anchors import (
    MIN_WINDOW_BYTES,
    AnchorRuns,
    find_anchor_runs,
    hash_windows,
)
from pulsekeep.llm.arrays import (
    byte_view,
    expand_group_indices,
    is_in,
    run_start_mask,
    splitmix64_mix,
    substrings,
)
from pulsekeep.llm.blocks import ColumnBatch, map_blocks
from pulsekeep.llm.columns import eval_once, text_bytes
from pulsekeep.llm.packing import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    SHUFFLE_BLOCK_BYTES,
    PackedShuffle,
    reduce_by_key,
)
from pulsekeep.llm.spans import SPANS_TYPE, Spans
from pulsekeep.llm.suffix_array import build_lcp_array, build_suffix_array
from pulsekeep.primitives.joins import lookup
from pulsekeep.session import get_shuffle_partitions
from pulsekeep.workspace import checkpoint_and_measure

_MIN_BUCKETS_PER_TASK = 4
# Suffix sorting needs far more memory than the segments themselves, so sort each bucket in parts.
_PARTS_PER_BUCKET = 8
_MAX_SEGMENT_WINDOWS = 32
_SEGMENTS_PER_BATCH = 200_000

# Common anchors are estimated from a 1-in-128 sample. They affect partitioning, never the result.
_PROBE_STEP = 128
_MIN_PROBE_HITS = 32
_MAX_COMMON_ANCHORS = 1_000_000

# The text hash disambiguates rows with the same doc_id.
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start", "size")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 1 << 23,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes for each row.
    Texts are compared as UTF-8 bytes without normalization, so a span may split a character. One
    bucket is used per `bucket_bytes` of text; neither that nor `fan_out` affects the result.

    Null text is treated as empty. Duplicates within one id are kept, even across rows with that id.
    Rows with a null id are left intact and never cause removals. Other columns are ignored.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    deduped_df, exact_duplicates_df, total_bytes = _split_exact_duplicates(
        texts, min_bytes
    )
    min_buckets = _MIN_BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    num_buckets = max(total_bytes // bucket_bytes, min_buckets)

    common_anchors = _find_common_anchors(texts, min_bytes)
    anchor_shuffle = PackedShuffle(num_buckets, ("tag", "doc_id"), fan_out=fan_out)
    shared_anchors_df = _find_shared_anchors(
        deduped_df, min_bytes, common_anchors, anchor_shuffle
    )
    segment_shuffle = PackedShuffle(
        num_buckets, (*_LOCATION_COLUMNS, "part"), "piece", fan_out
    )
    tagged_df = deduped_df.join(shared_anchors_df, "doc_id", "left")
    repeats_df = _find_repeats(tagged_df, min_bytes, common_anchors, segment_shuffle)
    return _remove_spans(texts, repeats_df.unionByName(exact_duplicates_df))


def _split_exact_duplicates(
    texts: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, int]:
    """Separate whole-text duplicates from the texts that need a substring search.

    Returns all rows with `text` nulled where no search is needed, the locations of the duplicates,
    and the total size in bytes of the eligible texts.
    """
    digests_df = texts.select(
        "doc_id",
        F.hash("text").alias("text_hash"),
        F.length("text").alias("size"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ).filter(F.col("doc_id").isNotNull() & (F.col("size") >= width))
    digests_df, metrics = checkpoint_and_measure(digests_df, total=F.sum("size"))
    first_ids_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    )
    duplicate_groups_df = lookup(
        digests_df, first_ids_df.filter(F.col("holders") > 1), ["digest"]
    )
    duplicates_df = duplicate_groups_df.filter(F.col("doc_id") > F.col("first_id"))
    # Use an outer join rather than a filter so that later joins can reuse one shuffle of the texts.
    flagged_df = texts.join(
        first_ids_df.select("first_id").distinct(),
        F.col("doc_id") == F.col("first_id"),
        "left",
    )
    search_text = F.when(F.col("first_id").isNotNull(), F.col("text"))
    return (
        flagged_df.select(
            "doc_id", F.hash("text").alias("text_hash"), search_text.alias("text")
        ),
        duplicates_df.withColumn("start", F.lit(0)).select(*_LOCATION_COLUMNS),
        metrics["total"] or 0,
    )


def _find_common_anchors(texts: DataFrame, width: int) -> np.ndarray:
    def extract_anchors(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        runs = find_anchor_runs(block["text"], width)
        yield {
            "anchor": runs.anchor.view(np.int64),
            "doc_id": block["doc_id"].take(runs.owner),
        }

    sample_df = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_PROBE_STEP)) == 0)
    anchors_df = map_blocks(
        sample_df, extract_anchors, "anchor bigint, doc_id bigint"
    ).distinct()
    common_df = (
        anchors_df.groupBy("anchor").count().filter(F.col("count") >= _MIN_PROBE_HITS)
    )
    top_anchors_df = common_df.orderBy(F.desc("count"), "anchor").limit(
        _MAX_COMMON_ANCHORS
    )
    return top_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def _anchor_fingerprints(anchors: np.ndarray) -> np.ndarray:
    """Return the top 31 bits of each anchor. A collision only causes an unnecessary search."""
    return (anchors >> np.uint64(33)).astype(np.int32)


def _find_shared_anchors(
    texts: DataFrame, width: int, common: np.ndarray, shuffle: PackedShuffle
) -> DataFrame:
    """Return each document's `tags`: fingerprints of non-common anchors shared with another one."""

    def pack_anchors(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        runs = find_anchor_runs(block["text"], width)
        runs = runs[~is_in(runs.anchor, common)]
        doc_ids = block["doc_id"].take(runs.owner)
        bucket_ids = runs.anchor % shuffle.buckets
        yield shuffle.send(
            {
                "bucket": bucket_ids,
                "tag": _anchor_fingerprints(runs.anchor),
                "doc_id": doc_ids,
            }
        )

    def find_shared_tags(bucket: pa.Table) -> pa.Table:
        tags, doc_ids = np.hstack(
            [[batch["tag"], batch["doc_id"]] for batch in shuffle.open(bucket)]
        )
        order = np.argsort(tags)
        tags, doc_ids = tags[order], doc_ids[order]
        is_group_start = run_start_mask(tags)
        group_ids = np.cumsum(is_group_start)
        is_shared = np.isin(
            group_ids,
            group_ids[run_start_mask(doc_ids) & ~is_group_start],
            kind="table",
        )
        return pa.table(
            {"doc_id": doc_ids[is_shared], "tag": tags[is_shared].astype(np.int32)}
        )

    buckets = shuffle.deliver(
        map_blocks(texts, pack_anchors, PAYLOAD_SCHEMA, SHUFFLE_BLOCK_BYTES)
    )
    shared_df = buckets.applyInArrow(find_shared_tags, "doc_id bigint, tag int")
    return (
        shared_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("tag").alias("tags"))
    )


def _find_repeats(
    tagged_df: DataFrame, width: int, common: np.ndarray, shuffle: PackedShuffle
) -> DataFrame:
    """Return the possibly overlapping locations of windows that occur in an earlier document."""

    def pack_segments(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        runs = find_anchor_runs(block["text"], width)
        is_common = is_in(runs.anchor, common)
        is_candidate = is_common | is_in(
            _anchor_fingerprints(runs.anchor), block["tags"].flatten()
        )
        runs = runs[is_candidate].split(
            np.where(is_common[is_candidate], 1, _MAX_SEGMENT_WINDOWS)
        )
        build_entries = partial(
            _build_segment_entries,
            block,
            width=width,
            common=common,
            buckets=shuffle.buckets,
        )
        for offset in range(0, len(runs.start), _SEGMENTS_PER_BATCH):
            yield shuffle.send(
                build_entries(runs[offset : offset + _SEGMENTS_PER_BATCH])
            )

    def search(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_search_bucket(bucket, shuffle, width)))

    # Shuffle output depends on block contents, so sort to keep task retries deterministic.
    sorted_df = tagged_df.sortWithinPartitions("doc_id")
    buckets = shuffle.deliver(
        map_blocks(sorted_df, pack_segments, PAYLOAD_SCHEMA, SHUFFLE_BLOCK_BYTES)
    )
    return buckets.applyInArrow(
        search, ", ".join(f"{name} bigint" for name in _LOCATION_COLUMNS)
    )


def _build_segment_entries(
    block: pa.RecordBatch,
    runs: AnchorRuns,
    width: int,
    common: np.ndarray,
    buckets: int,
) -> ColumnBatch:
    """Build the shuffle entries that assign each run's text segment to a bucket.

    A segment that occurs in an earlier document of the same block is a known duplicate. Only its
    location is sent, with an empty segment, to an arbitrary bucket.
    """
    data, offsets = byte_view(block["text"])
    starts = runs.start - offsets[runs.owner]
    sizes = runs.windows + width - 1
    segments = substrings(data, runs.start, sizes)
    doc_ids = block["doc_id"].take(runs.owner).to_numpy()
    is_dup = doc_ids > _min_by_group(
        segments.dictionary_encode().indices.to_numpy(), doc_ids
    )
    dup_spans = Spans(
        runs.owner[is_dup], starts[is_dup], (starts + sizes)[is_dup]
    ).merged()

    keys = runs.anchor.copy()
    is_common = is_in(runs.anchor, common)
    keys[is_common] = hash_windows(data, runs.start[is_common], width)
    dup_doc_ids = block["doc_id"].take(dup_spans.owner).to_numpy()
    dup_keys = splitmix64_mix((dup_doc_ids + dup_spans.start).view(np.uint64))
    keys = np.append(keys[~is_dup], dup_keys)
    row_idx = np.append(runs.owner[~is_dup], dup_spans.owner)
    return {
        "bucket": keys % buckets,
        "part": keys // buckets % _PARTS_PER_BUCKET,
        "doc_id": block["doc_id"].take(row_idx),
        "text_hash": block["text_hash"].take(row_idx),
        "start": np.append(starts[~is_dup], dup_spans.start),
        "size": np.append(sizes[~is_dup], dup_spans.end - dup_spans.start),
        "piece": pa.concat_arrays(
            [segments.filter(~is_dup), pa.nulls(len(dup_keys), segments.type)]
        ),
    }


def _search_bucket(
    bucket: pa.Table, shuffle: PackedShuffle, width: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a bucket's distinct segments, then yield the duplicate spans of each entry."""
    distinct = reduce_by_key(shuffle.open(bucket), "piece", "min", "doc_id", "part")
    _, offsets = byte_view(distinct["piece"])
    min_doc_ids = np.empty(offsets[-1], np.int64)
    for part in np.unique(distinct["part"]):
        in_part = distinct["part"] == part
        part_min_ids = _min_doc_id_per_window(
            distinct["piece"].filter(in_part), distinct["doc_id"][in_part], width
        )
        min_doc_ids[np.repeat(in_part, np.diff(offsets))] = part_min_ids

    for entries in shuffle.open(bucket):
        segment_idx = pc.index_in(entries["piece"], distinct["piece"]).to_numpy()
        is_known_dup = offsets[segment_idx] == offsets[segment_idx + 1]
        yield pa.record_batch(
            {name: entries[name][is_known_dup] for name in _LOCATION_COLUMNS}
        )
        entry_idx, position = expand_group_indices(
            np.where(is_known_dup, 0, entries["size"] - width + 1)
        )
        is_dup = (
            min_doc_ids[offsets[segment_idx][entry_idx] + position]
            < entries["doc_id"][entry_idx]
        )
        spans = Spans(
            entry_idx[is_dup], position[is_dup], position[is_dup] + width
        ).merged()
        doc_id, text_hash, start, _ = (
            entries[name][spans.owner] for name in _LOCATION_COLUMNS
        )
        locations = [doc_id, text_hash, start + spans.start, spans.end - spans.start]
        yield pa.record_batch(locations, list(_LOCATION_COLUMNS))


def _min_doc_id_per_window(
    segments: pa.Array, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """For each byte that starts a window, return the minimum doc id containing that window."""
    data, offsets = byte_view(segments)
    segment_idx = np.repeat(np.arange(len(segments)), np.diff(offsets))
    order = build_suffix_array(data, width)
    order = order[(np.arange(len(data)) + width <= offsets[segment_idx + 1])[order]]
    window_ids = np.cumsum(build_lcp_array(data, order, width) < width)
    min_doc_ids = doc_ids[segment_idx]
    min_doc_ids[order] = _min_by_group(window_ids, min_doc_ids[order])
    return min_doc_ids


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_min = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, values)
    return group_min[groups]


def _remove_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    def remove_from_block(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        spans = Spans.from_lists(block["places"]).merged()
        yield {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]),
            "n_removed": spans.covered(len(block)),
            "spans": spans.to_lists(len(block)),
            "kept": spans.cut_from(block["text"]),
        }

    span_struct = F.struct(
        "text_hash", "start", (F.col("start") + F.col("size")).alias("end")
    )
    doc_spans_df = (
        places.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(span_struct).alias("all"))
    )
    row_spans = eval_once(
        F.hash("text"),
        lambda text_hash: F.filter("all", lambda span: span["text_hash"] == text_hash),
    )
    joined_df = texts.join(doc_spans_df, "doc_id", "left").select(
        "doc_id", "text", row_spans.alias("places")
    )
    counts_schema = "doc_id bigint, n_bytes bigint, n_removed bigint"
    return map_blocks(
        joined_df,
        remove_from_block,
        f"{counts_schema}, spans {SPANS_TYPE}, kept binary",
    )
