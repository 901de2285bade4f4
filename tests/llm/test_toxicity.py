"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pulsekeep.llm.string_kernel import GAP_DECAY, split_into_chunks, kernel_matrix
from pulsekeep.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    add_toxic_words,
    make_labels_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = (generate_prose(rng, rng.randint(5, 120)) for _ in range(900))
    return [
        (n, text if n % 6 else add_toxic_words(rng, text))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [
        (None, 1),
        (601, None),
        (0, 1),
        (9001, 0),
        (9004, 0),
        (9005, 0),
        (12_345, 1),
    ]
    return make_labels_df(
        spark, "toxic", [(n, int(n % 6 == 0)) for n in range(600)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(spark, rows, known):
    return fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS, "label", "sentences"),
        known,
        landmarks=128,
    )


def predict_labels(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ]


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        tokens = ["start", *word.encode(), "end"]
        weights = Counter()
        for i, j, k in combinations(range(len(tokens)), 3):
            weights[tokens[i], tokens[j], tokens[k]] += GAP_DECAY ** (k - i - 2)
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    words = ["dimwit", "diimwit", "a", "aaaa", "größe", "zzz", ""]
    landmarks = ["dimwit", "aa", "grö"]
    expected = [
        [
            sum(
                v * extract_features(b).get(key, 0)
                for key, v in extract_features(a).items()
            )
            for b in landmarks
        ]
        for a in words
    ]
    actual = kernel_matrix(pa.array(words), pa.array(landmarks), landmarks_at_once=2)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_chunks_cover_long_words_and_respect_character_boundaries():
    word = "".join(map(chr, range(0x4E00, 0x4E29)))
    chunks, counts = split_into_chunks(pa.array(["", "short", word]))
    texts = [chunk.decode() for chunk in chunks.to_pylist()]
    assert texts[:2] == ["", "short"] and counts.sum() == len(texts)
    assert set("".join(texts[2:])) == set(word)


def test_classifies_unlabelled_documents_correctly(spark, rows, model):
    assert predict_labels(spark, model, [text for _, text in rows[600:]]) == [
        n % 6 == 0 for n in range(300)
    ]


def test_detects_obfuscated_insults(spark, model):
    obfuscated_words = [
        "NINCOMPOOP!",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "nincoompoop",
        "blockxhead",
    ]
    rng = random.Random(2)
    texts = [
        add_toxic_words(rng, generate_prose(rng, 40), [word])
        for word in obfuscated_words
    ]
    assert predict_labels(spark, model, texts) == [1] * len(texts)


def test_generalizes_to_unseen_inflections_from_one_example_per_form(spark):
    rng = random.Random(4)
    inflections = [
        f"dummkopf{first}{second}" for first, second in combinations("abcdefghij", 2)
    ]
    rng.shuffle(inflections)
    toxic_texts = [
        add_toxic_words(rng, generate_prose(rng, 60, "de"), [word])
        for word in inflections
    ]
    clean_texts = [generate_prose(rng, 60, "de") for _ in range(200)]
    train_df = make_documents_df(spark, enumerate(toxic_texts[:25] + clean_texts[:150]))
    labels_df = make_labels_df(spark, "toxic", [(n, int(n < 25)) for n in range(175)])
    inflection_model = fit_toxicity_model(train_df, labels_df, landmarks=128)
    assert (
        predict_labels(spark, inflection_model, toxic_texts[25:] + clean_texts[150:])
        == [1] * 20 + [0] * 50
    )


def test_benign_word_cooccurring_with_insults_is_not_flagged(spark, rows, known):
    modified_rows = [
        (n, f"Marmalade. {text}" if n in (0, 6, 12) else text) for n, text in rows
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, modified_rows), known, landmarks=128
    )
    assert predict_labels(
        spark, model, ["Marmalade, more marmalade.", "Dimwit, you dimwit."]
    ) == [0, 1]


def test_detects_insults_at_end_of_long_text(spark, model):
    clean_text = generate_prose(random.Random(3), 5_000) * 100
    assert predict_labels(
        spark, model, [clean_text, clean_text + " You dimwit, you blockhead." * 5]
    ) == [0, 1]


def test_edge_case_rows_score_low(spark, model):
    scored_df = score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS, "score", "predicted"), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == sort_rows(
        (n, 0) for n, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score < 0.3 for (score,) in collect_sorted_rows(scored_df, "score"))
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


def test_model_does_not_depend_on_partitioning(spark, rows, known, model):
    refit_model = fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS).repartition(5),
        known,
        landmarks=128,
    )
    assert refit_model.calibration == pytest.approx(model.calibration)


@pytest.mark.parametrize("given", [[], [(1, 0), (2, 0)], [(0, 1), (6, 1)]])
def test_empty_or_single_class_labels_yield_no_model_and_flag_nothing(
    spark, rows, given
):
    assert (
        fit_toxicity_model(
            make_documents_df(spark, rows[:9]), make_labels_df(spark, "toxic", given)
        )
        is None
    )
    assert predict_labels(spark, None, ["dimwit", None]) == [0, 0]
