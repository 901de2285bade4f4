"""Detect and remove benchmark passages from training documents.

A task indexes the benchmark items in a suffix automaton and writes it to shared storage, where
the scan tasks load it. The corpus is streamed through the index without a shuffle. A benchmark
too large for one automaton is split into partitions, which are indexed in parallel.
"""

import math
import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    byte_view,
    is_in,
    split_words,
)
from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns
from pulsekeep.llm.columns import text_bytes
from pulsekeep.llm.spans import SPANS_TYPE, Spans
from pulsekeep.llm.suffix_automaton import SuffixAutomaton
from pulsekeep.workspace import checkpoint, checkpoint_and_measure, create_scratch_path

_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_INDEX_SCHEMA = "index binary, part bigint"
_OUTPUT_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match bigint, spans {SPANS_TYPE},"
    " item_ids array<string>, clean_text binary"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_hit_percent: int = 5,
    part_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Flag and remove passages that match a window of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. Adds the
    columns `n_words`, `n_hit`, `spans` (matches as word offsets), `longest_match` (the longest
    match containing a window), `item_ids` (sorted strings), `clean_text` (the text without the
    spans) and `contaminated` (true if at least `max_hit_percent` of the words match).

    One automaton is built per `part_bytes` of items, and an item is never split. Each additional
    automaton costs another pass over the corpus. Tasks read the indexes with Arrow, so the shared
    storage must be on a file system that Arrow supports.

    A null text has no words and stays null. An item without words matches nothing, an item with
    a null id can match but is not listed, and a duplicate id is listed once. Rows are processed
    independently, so ids may be null or duplicated. Existing columns with the same names as the
    output columns are overwritten.
    """
    match_cols = [
        F.array().cast(SPANS_TYPE),
        F.array().cast("array<string>"),
        F.lit(0).cast("bigint"),
    ]
    for i, path in enumerate(_write_indexes(benchmark, window_words, part_bytes)):
        scan = _LazyIndex(path).scan
        docs = with_batch_columns(
            checkpoint(docs) if i else docs,
            [text_bytes(), *match_cols],
            scan,
            _OUTPUT_SCHEMA,
        )
        match_cols = [F.col("spans"), F.col("item_ids"), F.col("longest_match")]
    has_hit = F.col("n_hit") > 0
    return docs.withColumns(
        {
            "clean_text": F.when(has_hit, F.col("clean_text").cast("string")).otherwise(
                F.col("text")
            ),
            "contaminated": has_hit
            & (100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")),
        }
    )


def _write_indexes(
    benchmark: DataFrame, window_words: int, part_bytes: int
) -> list[str]:
    """Hash-partition the items, index each partition in a task and return the index file paths."""

    def build_index(partition: pa.Table) -> pa.Table:
        pickled_index = cloudpickle.dumps(_BenchmarkIndex(partition, window_words))
        return pa.table({"index": [pickled_index], "part": partition["part"][:1]})

    spark = benchmark.sparkSession
    # This empty item matches nothing, but ensures that even an empty benchmark has one partition.
    placeholder = spark.sql("SELECT CAST(NULL AS string) AS item_id, X'' AS text")
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).unionByName(
        placeholder
    )
    items, metrics = checkpoint_and_measure(items, size=F.sum(F.length("text") + 1))
    part_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(math.ceil(metrics["size"] / part_bytes))
    )
    indexes = (
        items.withColumn("part", part_id)
        .groupBy("part")
        .applyInArrow(build_index, _INDEX_SCHEMA)
    )
    index_dir = create_scratch_path(spark, "benchmark")
    indexes.write.partitionBy("part").parquet(index_dir)
    return sorted(spark.read.schema(_INDEX_SCHEMA).parquet(index_dir).inputFiles())


class _BenchmarkIndex:
    """The vocabulary, bigrams and suffix automaton of one benchmark partition."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = split_words(items["text"].combine_chunks(), _SEPARATORS, lower=True)
        tokens, self._vocabulary = words.encode()
        self._pairs = pa.array(np.unique(self._pair_keys(tokens)))
        self._shortest = words.counts[words.counts > 0].min(initial=window_words)
        sequences = [
            seq.tolist()
            for seq in np.split(tokens, sizes_to_offsets(words.counts)[1:-1])
        ]
        self.automaton = SuffixAutomaton(sequences, window_words)
        self.item_ids = items["item_id"].to_pylist()

    def stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, list[int]]]:
        """Yield the start offset and tokens of each segment long enough to contain a window.

        A match cannot span a bigram that occurs in no item, so texts are split at those bigrams.
        """
        word_ids, batch_vocabulary = words.encode()
        tokens = (
            pc.index_in(batch_vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        is_known_bigram = is_in(self._pair_keys(tokens), self._pairs)
        split_points = np.flatnonzero(~is_known_bigram | (np.diff(words.owner) > 0)) + 1
        starts = np.append(0, split_points)
        ends = np.append(split_points, len(tokens))
        candidates = np.flatnonzero(ends - starts >= self._shortest)
        for segment in candidates[tokens[starts[candidates]] >= 0]:
            yield starts[segment], tokens[starts[segment] : ends[segment]].tolist()

    @staticmethod
    def _pair_keys(tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) << 32 | tokens[1:]


class _LazyIndex:
    """An index that is serialized as a path and loaded once per task, on first use."""

    def __init__(self, path: str) -> None:
        # Hadoop and Arrow use different URI schemes for S3.
        self._path = path.replace("s3a://", "s3://", 1)

    @cached_property
    def _index(self) -> _BenchmarkIndex:
        fs, path = FileSystem.from_uri(self._path)
        with pq.ParquetFile(path, filesystem=fs) as parquet_file:
            return cloudpickle.loads(
                parquet_file.read(use_threads=False)["index"][0].as_py()
            )

    def scan(self, *columns: pa.Array) -> ColumnBatch:
        return _scan_with_index(self._index, *columns)


def _scan_with_index(
    index: _BenchmarkIndex,
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
    longest_match: pa.Array,
) -> ColumnBatch:
    """Scan a batch against one index partition and merge the hits with those of earlier ones."""
    words = split_words(texts, _SEPARATORS, lower=True)
    word_offsets = sizes_to_offsets(words.counts)
    previous_spans = Spans.from_lists(spans)
    windows = list(zip(previous_spans.owner, previous_spans.start, previous_spans.end))
    item_ids, longest_match = item_ids.to_pylist(), longest_match.to_pylist()
    matched_items = [set() for _ in range(len(texts))]
    for start, tokens in index.stretches(words):
        row = int(words.owner[start])
        offset = int(start - word_offsets[row])
        for (
            end,
            window_size,
            match_length,
            item_indices,
        ) in index.automaton.find_windows(tokens):
            windows.append((row, offset + end - window_size, offset + end))
            matched_items[row] |= item_indices
            longest_match[row] = max(longest_match[row], match_length)

    hits = Spans(*np.array(windows, np.int64).reshape(-1, 3).T).merged()
    n_hit = hits.covered(len(texts))
    byte_offsets = byte_view(texts)[1][hits.owner]
    byte_spans = Spans(
        hits.owner,
        words.starts[word_offsets[hits.owner] + hits.start] - byte_offsets,
        words.ends[word_offsets[hits.owner] + hits.end - 1] - byte_offsets,
    )
    merged_ids = (
        {*old, *(index.item_ids[i] for i in new)}
        for old, new in zip(item_ids, matched_items)
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "longest_match": longest_match,
        "spans": hits.to_lists(len(texts)),
        "item_ids": [sorted(ids - {None}) for ids in merged_ids],
        "clean_text": pc.if_else(n_hit > 0, byte_spans.cut_from(texts), None),
    }
