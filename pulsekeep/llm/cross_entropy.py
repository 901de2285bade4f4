"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

A target n-gram model is trained on the in-domain documents and a background model on the whole
corpus. Both use the same order, vocabulary and smoothing, and background counts are scaled to
the target's size, so the models differ only in their training data.

The n-gram tables grow with the corpus and are never collected on one node. Each block of texts
shuffles its distinct n-grams and local counts to buckets. Each bucket sums the counts and returns
the totals to the blocks. A frequent n-gram thus costs one entry per block, not per document.

The vocabulary is also distributed. In an earlier shuffle, each block sends its distinct words as
64-bit hashes, and the buckets respond with token IDs: small integers that compress far better.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    splitmix64_mix,
    split_words,
    stable_hashes,
)
from pulsekeep.llm.blocks import ColumnBatch, map_blocks
from pulsekeep.llm.columns import text_bytes
from pulsekeep.llm.packing import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    SHUFFLE_BLOCK_BYTES,
    Entries,
    PackedShuffle,
    reduce_by_key,
    pack,
    unpack,
)
from pulsekeep.session import overriding, get_shuffle_partitions
from pulsekeep.workspace import checkpoint_and_measure

_MAX_ORDER = 3
# N-grams are stored as reversed, zero-padded token IDs. No ID is 0, so orders cannot collide.
_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_TOKEN_FIELDS = tuple(f"back{lag}" for lag in range(_MAX_ORDER))

_MIN_WORD_COUNT = 2
_MIN_BUCKETS_PER_TASK = 4
# Responses are partitioned by block ID; at this ratio, few blocks share a partition.
_PARTITIONS_PER_BLOCK = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MODEL_NAMES = ("target", "background")
_BLOCK_SCHEMA = "ids array<bigint>, in_target array<boolean>, sizes array<bigint>, hashes binary, words binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus totals for both models. Tuples are (target, background)."""

    order: int
    prior_weight: float
    vocabulary_size: int
    tokens: tuple[int, int]
    texts: tuple[int, int]


def score_cross_entropy(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_weight: float = 200.0,
    block_bytes: int = SHUFFLE_BLOCK_BYTES,
    ngrams_per_bucket: int = 1_000_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, both losses in bits per token, and their difference.

    `score` is target loss minus background loss; lower means more similar to the rows where
    `in_target` is true. Texts are split on ASCII whitespace, with A-Z lowercased and an end token
    appended. Words that occur only once map to the unknown token; the vocabulary is otherwise
    uncapped. Each order is smoothed with the next lower order as a Dirichlet prior of weight
    `prior_weight`. Scoring is leave-one-out, so a row gains nothing from being in the target set.
    The last three parameters only control partitioning and do not affect the scores.

    Null or empty text is scored on its end token alone. Every row is counted and scored, even if
    its ID is null or duplicated. Null `in_target` is treated as false, and all scores are 0 if the
    target set is empty. Other columns are ignored.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    texts = docs.select(F.col("doc_id").cast("bigint"), target_flag, text_bytes())
    blocks, stats = _materialize_blocks(
        map_blocks(texts, _encode_block, _BLOCK_SCHEMA, block_bytes)
    )
    token_counts, text_counts = (
        (stats[f"target_{unit}"], stats[unit]) for unit in ("tokens", "texts")
    )
    min_buckets = _MIN_BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    buckets = max(order * token_counts[1] // ngrams_per_bucket, min_buckets)
    response_partitions = _PARTITIONS_PER_BLOCK * max(stats["blocks"], 1)
    word_shuffle = PackedShuffle(
        buckets, ("block", "slot", "word", "count"), fan_out=fan_out
    )
    numbering = PackedShuffle(
        response_partitions, ("block", "slot", "token"), fan_out=fan_out
    )
    blocks, num_known_words, token_limit = _with_token_ids(
        blocks, word_shuffle, numbering
    )
    params = _ModelParams(
        order, prior_weight, num_known_words + 2, token_counts, text_counts
    )
    request_shuffle = PackedShuffle(
        buckets,
        ("block", "slot", *_TOKEN_FIELDS[:order], *_MODEL_NAMES),
        fan_out=fan_out,
    )
    response_shuffle = PackedShuffle(
        response_partitions, ("block", "slot", *_MODEL_NAMES), fan_out=fan_out
    )
    build_ngrams = partial(
        _BlockNGrams, order=order, numbering=numbering, buckets=buckets
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_count_requests(block, build_ngrams(block), request_shuffle)
                for block in batch.to_struct_array()
            )

    def build_responses(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(
                _build_count_responses(
                    bucket, request_shuffle, response_shuffle, token_limit
                )
            )
        )

    def score_partition(block_table: pa.Table, payloads: pa.Table) -> pa.Table:
        blocks = block_table.to_struct_array()
        scores = (
            _score_block(
                block, build_ngrams(block), response_shuffle.open(payloads), params
            )
            for block in blocks
        )
        return pa.concat_tables(scores)

    requests = request_shuffle.deliver(
        blocks.mapInArrow(build_requests, PAYLOAD_SCHEMA)
    )
    responses = response_shuffle.deliver(
        requests.applyInArrow(build_responses, PAYLOAD_SCHEMA)
    )
    losses = (
        blocks.groupBy("lane")
        .cogroup(responses)
        .applyInArrow(score_partition, _SCORE_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _encode_block(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Dictionary-encode `words` as slots (indices) into distinct `hashes`, most frequent first.

    Slots are small but vary widely between neighbours, so their cumulative sum compresses better.
    """
    words = split_words(block["text"], lower=True)
    word_ids, distinct_words = words.encode()
    hashes = stable_hashes(distinct_words).view(np.int64)
    frequency_order = np.lexsort((hashes, -np.bincount(word_ids)))
    yield {
        "ids": [block["doc_id"].to_pylist()],
        "in_target": [block["in_target"].to_pylist()],
        "sizes": [words.counts + 1],
        "hashes": [pack(hashes[frequency_order].reshape(1, -1))],
        "words": [pack(np.argsort(frequency_order)[word_ids].cumsum().reshape(1, -1))],
    }


def _materialize_blocks(encoded: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Assign block IDs, checkpoint the blocks, and return them with block, token and text counts.

    The checkpoint keeps IDs stable across retries, so responses always reach the right block.
    IDs are unique because hashing a single 64-bit integer is a bijection.
    """

    def sum_elements(values: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.coalesce(
            F.sum(F.aggregate(values, zero, lambda acc, x: acc + x)), zero
        )

    target_flags = F.col("in_target").cast("array<bigint>")
    return checkpoint_and_measure(
        encoded.withColumn("block", F.xxhash64(F.monotonically_increasing_id())),
        blocks=F.count("*"),
        target_tokens=sum_elements(
            F.zip_with("sizes", target_flags, lambda size, flag: size * flag)
        ),
        tokens=sum_elements(F.col("sizes")),
        target_texts=sum_elements(target_flags),
        texts=sum_elements(F.array(F.size("sizes"))),
    )


def _with_token_ids(
    blocks: DataFrame, word_shuffle: PackedShuffle, numbering: PackedShuffle
) -> tuple[DataFrame, int, int]:
    """Add each block's partition key (`lane`) and the payloads holding its token IDs (`tokens`).

    Also return the number of in-vocabulary words and an exclusive upper bound on token IDs.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_token_requests(block, word_shuffle)
                for block in batch.to_struct_array()
            )

    def build_responses(bucket: pa.Table) -> pa.Table:
        return _assign_token_ids(bucket, word_shuffle, numbering)

    requests = word_shuffle.deliver(blocks.mapInArrow(build_requests, PAYLOAD_SCHEMA))
    responses = requests.applyInArrow(
        build_responses, f"{PAYLOAD_SCHEMA}, known bigint"
    )
    # The word shuffle files are no longer needed once the responses are checkpointed.
    with overriding(blocks.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        responses, stats = checkpoint_and_measure(
            responses, known=F.sum("known"), most=F.max("known")
        )
    token_limit = _FIRST_WORD + (stats["most"] or 0) * word_shuffle.buckets
    token_payloads = numbering.deliver(responses.drop("known")).agg(
        F.collect_list("parcel").alias("tokens")
    )
    keyed_blocks = blocks.drop("hashes").withColumn(
        "lane", F.pmod("block", F.lit(numbering.buckets))
    )
    # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
    return (
        keyed_blocks.join(token_payloads.hint("merge"), "lane", "left"),
        stats["known"] or 0,
        token_limit,
    )


def _decode_word_slots(block: pa.StructScalar) -> np.ndarray:
    (cumulative_slots,), _ = unpack(block["words"].as_py())
    return np.diff(cumulative_slots, prepend=0)


def _build_token_requests(
    block: pa.StructScalar, word_shuffle: PackedShuffle
) -> pa.RecordBatch:
    """Range-partition a block's words by hash, so that each bucket's slots form contiguous runs."""
    (hashes,), _ = unpack(block["hashes"].as_py())
    return word_shuffle.send(
        {
            "bucket": hashes.view(np.uint64)
            // np.uint64(2**64 // word_shuffle.buckets + 1),
            "block": np.full(len(hashes), block["block"].as_py()),
            "slot": np.arange(len(hashes)),
            "word": hashes,
            "count": np.bincount(_decode_word_slots(block)),
        }
    )


def _assign_token_ids(
    bucket: pa.Table, word_shuffle: PackedShuffle, numbering: PackedShuffle
) -> pa.Table:
    """Return each requested word's token ID, with the vocabulary size in the first row's `known`.

    IDs are allocated round-robin across buckets, and each bucket assigns its lowest IDs to its
    most frequent words.
    """
    totals = reduce_by_key(word_shuffle.open(bucket), "word", "sum", "count")
    rank = np.argsort(np.lexsort((totals["word"].to_numpy(), -totals["count"])))
    is_known = totals["count"] >= _MIN_WORD_COUNT

    def build_response(asked: Entries) -> pa.RecordBatch:
        word_idx = pc.index_in(asked["word"], totals["word"]).to_numpy()
        candidate_ids = (
            _FIRST_WORD + rank[word_idx] * word_shuffle.buckets + asked["bucket"]
        )
        token_ids = np.where(is_known[word_idx], candidate_ids, _UNKNOWN)
        partition_ids = asked["block"] % numbering.buckets
        return numbering.send({**asked, "token": token_ids, "bucket": partition_ids})

    payloads = pa.Table.from_batches(
        [build_response(request) for request in word_shuffle.open(bucket)]
    )
    return payloads.append_column(
        "known", [np.pad([is_known.sum()], (0, len(payloads) - 1))]
    )


class _BlockNGrams:
    """The distinct n-grams (`keys`) of a block.

    For each order, `ending_at` holds the index of the n-gram that ends at each token. `dealt`
    holds the key indices sorted by `bucket`. A key's slot is its position in that order, so the
    slots in each payload are contiguous.
    """

    def __init__(
        self, block: pa.StructScalar, order: int, numbering: PackedShuffle, buckets: int
    ) -> None:
        self.sizes = block["sizes"].values.to_numpy()
        self.owner, self.place = expand_group_indices(self.sizes)
        self.in_target = block["in_target"].values.to_numpy(zero_copy_only=False)[
            self.owner
        ]
        slots = _decode_word_slots(block)
        slot_to_token = np.empty(slots.max(initial=-1) + 1, np.int64)
        for response in numbering.open(
            pa.table({"parcel": block["tokens"].values or []})
        ):
            in_block = response["block"] == block["block"].as_py()
            slot_to_token[response["slot"][in_block]] = response["token"][in_block]

        # A token's block-local ID is its index in `tokens`.
        tokens, local_ids = np.unique(
            np.append(slot_to_token, [_START, _END]), return_inverse=True
        )
        start_id, end_id = local_ids[-2:]
        sequence = np.insert(local_ids[slots], np.cumsum(self.sizes - 1), end_id)
        keys = [np.pad([tokens], ((0, order - 1), (0, 0)))]
        ending_at = [sequence]
        for lag in range(1, order):
            lagged_ids = np.where(self.place >= lag, np.roll(sequence, lag), start_id)
            pairs, ngram_idx = np.unique(
                ending_at[-1] * len(tokens) + lagged_ids, return_inverse=True
            )
            suffix_idx, first_token_idx = np.divmod(pairs, len(tokens))
            keys.append(keys[-1].take(suffix_idx, axis=1))
            keys[-1][lag] = tokens[first_token_idx]
            ending_at.append(ngram_idx)
        offsets = sizes_to_offsets([order_keys.shape[1] for order_keys in keys])
        self.ending_at = np.stack(ending_at) + offsets[:-1, None]
        self.keys = np.hstack(keys)

        hashes = reduce(
            lambda acc, token: splitmix64_mix(acc + token), self.keys.view(np.uint64), 0
        )
        # Downcast so that NumPy can use its linear-time radix sort for types of up to 16 bits.
        self.bucket = (hashes % buckets).astype(np.min_scalar_type(buckets))
        self.dealt = np.argsort(self.bucket, kind="stable")


def _build_count_requests(
    block: pa.StructScalar, ngrams: _BlockNGrams, request_shuffle: PackedShuffle
) -> pa.RecordBatch:
    bucket_order = ngrams.dealt
    target_ngrams = ngrams.ending_at[:, ngrams.in_target]
    return request_shuffle.send(
        {
            "bucket": ngrams.bucket[bucket_order],
            "block": np.full(len(bucket_order), block["block"].as_py()),
            "slot": np.arange(len(bucket_order)),
            **dict(zip(_TOKEN_FIELDS, ngrams.keys.take(bucket_order, axis=1))),
            "target": np.bincount(target_ngrams.ravel(), minlength=len(bucket_order))[
                bucket_order
            ],
            "background": np.bincount(
                ngrams.ending_at.ravel(), minlength=len(bucket_order)
            )[bucket_order],
        }
    )


def _with_ngram_key(asked: Entries, token_limit: int) -> Entries:
    """Combine each n-gram's token IDs into one `key`: int64 if it fits (faster), else binary."""
    fields = [asked[name] for name in _TOKEN_FIELDS if name in asked]
    if token_limit ** len(fields) < 2**63:
        return {
            **asked,
            "key": reduce(lambda key, token: key * token_limit + token, fields),
        }
    tokens = np.stack(fields, axis=1)
    key_type = pa.binary(tokens.shape[1] * tokens.itemsize)
    return {
        **asked,
        "key": pa.Array.from_buffers(
            key_type, len(tokens), [None, pa.py_buffer(tokens)]
        ),
    }


def _build_count_responses(
    bucket: pa.Table,
    request_shuffle: PackedShuffle,
    response_shuffle: PackedShuffle,
    token_limit: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each request with its block-local counts replaced by the corpus totals."""
    with_key = partial(_with_ngram_key, token_limit=token_limit)
    totals = reduce_by_key(
        map(with_key, request_shuffle.open(bucket)), "key", "sum", *_MODEL_NAMES
    )
    for request in map(with_key, request_shuffle.open(bucket)):
        ngram_idx = pc.index_in(request["key"], totals["key"]).to_numpy()
        counts = {
            model_name: totals[model_name][ngram_idx] for model_name in _MODEL_NAMES
        }
        yield response_shuffle.send(
            {**request, **counts, "bucket": request["block"] % response_shuffle.buckets}
        )


def _score_block(
    block: pa.StructScalar,
    ngrams: _BlockNGrams,
    responses: Iterator[Entries],
    params: _ModelParams,
) -> pa.Table:
    totals = np.empty((len(_MODEL_NAMES), len(ngrams.dealt)), np.int64)
    for response in responses:
        block_rows = np.flatnonzero(response["block"] == block["block"].as_py())
        key_idx = ngrams.dealt[response["slot"][block_rows]]
        for counts, model_name in zip(totals, _MODEL_NAMES):
            counts[key_idx] = response[model_name][block_rows]
    in_doc_counts = []
    for ngram_idx in ngrams.ending_at:
        doc_ngram_keys = ngrams.owner << 32 | ngram_idx
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        in_doc_counts.append(counts[inverse])

    def compute_mean_loss(
        model_idx: int, in_training_set: np.ndarray | bool
    ) -> np.ndarray:
        scale = params.tokens[0] / max(params.tokens[model_idx], 1)
        prob = 1 / params.vocabulary_size
        context_count = (
            params.tokens[model_idx] - in_training_set * ngrams.sizes[ngrams.owner]
        )
        prior_weight = params.vocabulary_size
        for ngram_idx, in_doc_count in zip(ngrams.ending_at, in_doc_counts):
            ngram_count = totals[model_idx][ngram_idx] - in_training_set * in_doc_count
            prob = (scale * ngram_count + prior_weight * prob) / (
                scale * context_count + prior_weight
            )
            context_count = np.where(
                ngrams.place > 0,
                np.roll(ngram_count, 1),
                params.texts[model_idx] - in_training_set,
            )
            prior_weight = params.prior_weight
        return np.bincount(ngrams.owner, -np.log2(prob)) / ngrams.sizes

    return pa.table(
        {
            "doc_id": block["ids"].values,
            "n_tokens": ngrams.sizes,
            "target_loss": compute_mean_loss(0, ngrams.in_target),
            "background_loss": compute_mean_loss(1, True),
        }
    )
