import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsekeep.llm.cross_entropy import _with_ngram_key, score_cross_entropy
from pulsekeep.llm.packing import PackedShuffle, pack, unpack
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.brute_force import compute_cross_entropies
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose


@pytest.mark.parametrize(
    "order, layout",
    [
        (1, {}),
        (2, {}),
        (2, {"block_bytes": 300, "fan_out": 4}),
        (3, {"block_bytes": 1_000}),
    ],
)
def test_losses_match_reference_implementation(spark, order, layout):
    rng = random.Random(order)
    rows = [
        (n, generate_prose(rng, rng.randrange(60), "de" if n % 3 else "en").title())
        for n in range(60)
    ]
    docs = make_documents_df(
        spark, rows + EDGE_CASE_ROWS, "in_target", "score", "block", "tokens"
    )
    scored = score_cross_entropy(docs, F.col("doc_id") % 3 == 0, order, 5.0, **layout)
    labeled_rows = [
        (n, text, n is not None and n % 3 == 0) for n, text in rows + EDGE_CASE_ROWS
    ]
    actual = collect_sorted_rows(scored, "doc_id", "target_loss", "background_loss")
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(compute_cross_entropies(labeled_rows, order, 5.0))
    ]


def test_unlabeled_documents_similar_to_target_score_lowest(spark):
    rng = random.Random(4)
    rows = [(n, generate_prose(rng, 80, ("en", "de", "fr")[n % 3])) for n in range(300)]
    in_target = (F.col("doc_id") % 3 == 0) & (F.col("doc_id") < 150)
    scores = dict(
        collect_sorted_rows(
            score_cross_entropy(make_documents_df(spark, rows), in_target),
            "doc_id",
            "score",
        )
    )
    assert all((score < 0) == (n % 3 == 0) for n, score in scores.items())
    target_scores, held_out_scores = (
        [scores[n] for n in range(start, start + 150, 3)] for start in (0, 150)
    )
    assert np.mean(target_scores) == pytest.approx(np.mean(held_out_scores), abs=0.1)


def test_scores_every_token_of_very_long_document(spark):
    docs = make_documents_df(spark, [(1, "to and fro " * 300_000), (2, "to and fro")])
    scored = score_cross_entropy(docs, F.col("doc_id") == 2)
    assert collect_sorted_rows(
        scored.filter(~F.isnan("score")), "doc_id", "n_tokens"
    ) == [(1, 900_001), (2, 4)]


def test_large_vocabulary_includes_every_word_seen_twice(spark):
    num_texts, num_words, prior = 110, 20_000, 5.0
    words_expr = (
        f"transform(sequence(1, {num_words}), n -> concat(id % {num_texts}, '_', n))"
    )
    docs = spark.range(2 * num_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    scored = score_cross_entropy(docs, F.col("doc_id") < num_texts, prior_weight=prior)

    # Each unigram and bigram of a non-target document occurs exactly once in the target corpus.
    num_tokens = num_texts * (num_words + 1)
    vocab_size = num_texts * num_words + 2
    word_prob, eos_prob = np.array([2, num_texts + 1]) / (num_tokens + vocab_size)
    probs = (1 + prior * np.array([word_prob, word_prob, eos_prob])) / (
        np.array([num_texts, 1, 1]) + prior
    )
    expected = -np.log2(probs) @ [1, num_words - 1, 1] / (num_words + 1)
    actual = collect_sorted_rows(
        scored.filter(F.col("doc_id") >= num_texts), "target_loss"
    )
    assert [loss for (loss,) in actual] == pytest.approx(
        [expected] * num_texts, rel=1e-10
    )


@pytest.mark.parametrize(
    "order, token_limit, is_number",
    [
        (1, 5, True),
        (2, 2**31, True),
        (2, 2**40, False),
        (3, 2**21 - 1, True),
        (3, 2**32, False),
    ],
)
def test_ngram_keys_are_unique_and_use_int64_when_they_fit(
    order, token_limit, is_number
):
    ngrams = list(product([0, 1, token_limit // 2, token_limit - 1], repeat=order))
    token_columns = dict(zip(("back0", "back1", "back2"), np.array(ngrams * 2).T))
    keys = pa.array(_with_ngram_key(token_columns, token_limit)["key"])
    assert pa.types.is_int64(keys.type) == is_number
    assert keys.dictionary_encode().indices.to_pylist() == [*range(len(ngrams))] * 2


def test_handles_empty_target_and_empty_input(spark):
    scored = score_cross_entropy(make_documents_df(spark, EDGE_CASE_ROWS), F.lit(None))
    assert collect_sorted_rows(scored, "score") == [(0.0,)] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(
            score_cross_entropy(make_documents_df(spark, []), F.lit(True))
        )
        == []
    )


@pytest.mark.parametrize("values", [[], [0, -1, 2**63 - 1, -(2**63)]])
def test_pack_unpack_round_trip(values):
    matrix, extra = unpack(pack(np.array([values, values[::-1]], np.int64), b"more"))
    assert (matrix.tolist(), bytes(extra)) == ([values, values[::-1]], b"more")


@pytest.mark.parametrize("extra", [b"", b"more"])
def test_unpacked_extra_bytes_do_not_retain_packed_buffer(extra):
    _, actual = unpack(pack(np.arange(10_000).reshape(2, -1), extra))
    assert bytes(actual) == extra and actual.base is None


def test_packed_shuffle_preserves_duplicates_and_reads_null_strings_as_empty():
    shuffle = PackedShuffle(3, ("n",), "text")
    numbers = np.array([-(2**63), 7, 2**63 - 1, 7])
    texts = pa.array([None, b"a", b"", b"a"])
    packed = shuffle.send(
        {"bucket": np.array([2, 0, 2, 0], np.uint64), "n": numbers, "text": texts}
    )
    (actual,) = shuffle.open(pa.table(packed))
    assert list(zip(actual["bucket"], actual["n"], actual["text"].to_pylist())) == [
        (0, 7, b"a"),
        (0, 7, b"a"),
        (2, -(2**63), b""),
        (2, 2**63 - 1, b""),
    ]
