"""Tests for quality filtering. All low-quality texts are synthetic."""

import random

import numpy as np

from pulsekeep.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from pulsekeep.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_text_statistics,
)
from tests.builders import make_df, sort_rows, collect_sorted_rows
from tests.llm.brute_force import compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_prose,
)

KEEP_ALL = DecisionList((), True)


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "b", "é#", "<😀>", " ", " ", " ", "\n", "\n", "\t", "\r"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(200)
    ]
    rows += [(200 + n, "a " * n) for n in range(12)] + [
        (300, generate_prose(rng, 9_000) * 50),
        *EDGE_CASE_ROWS,
    ]
    stats_df = with_text_statistics(
        make_documents_df(spark, rows, "n_words", "N_SYMBOLS")
    )
    assert collect_sorted_rows(
        stats_df, "doc_id", *compute_text_statistics("")
    ) == sort_rows(
        (doc_id, *compute_text_statistics(text).values()) for doc_id, text in rows
    )


def test_base_rule_threshold_boundaries(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated_text = "a b c d e f g h i " * 2
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        repeated_text + make_distinct_words(41),
        repeated_text + make_distinct_words(42),
        None,
        "",
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, enumerate(texts), "kept", "rule"), KEEP_ALL
    )
    assert [kept for _, kept in collect_sorted_rows(result_df, "doc_id", "kept")] == [
        0,
        1,
        0,
        1,
        0,
        0,
    ]


def test_first_matching_rule_takes_precedence(spark):
    above_one = Condition("x", True, 1)
    above_five = Condition("x", True, 5)
    rules = DecisionList(
        (Rule((above_five,), True), Rule((above_one, Condition("x", False, 7)), False)),
        True,
    )
    df = make_df(spark, [(1,), (5,), (6,)], "x bigint")
    assert collect_sorted_rows(df.select("x", rules.verdict(), rules.reason())) == [
        (1, True, None),
        (5, False, "x > 1 and x <= 7"),
        (6, True, "x > 5"),
    ]


def test_pruning_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(2)
    features = {name: rng.random(6_000) for name in "abcde"}
    is_low_quality = ((features["a"] > 0.6) & (features["b"] <= 0.5)) | (
        features["c"] > 0.9
    )
    model = learn_decision_list(features, is_low_quality == (rng.random(6_000) < 0.05))
    learned_rules = [
        sorted(
            (condition.statistic, condition.above, round(condition.threshold, 1))
            for condition in rule.conditions
        )
        for rule in model.rules
    ]
    assert model.default is True
    assert sorted(learned_rules[:2]) == [
        [("a", True, 0.6), ("b", False, 0.5)],
        [("c", True, 0.9)],
    ]
    assert len(learned_rules) <= 3


def test_constant_feature_produces_no_rules():
    assert learn_decision_list({"a": np.ones(10)}, np.arange(10) < 5) == KEEP_ALL


def test_learned_rules_classify_unlabelled_documents(spark):
    rng = random.Random(3)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (n, transforms[n % 5](generate_prose(rng, rng.randint(40, 200))))
        for n in range(500)
    ]
    label_rows = [(n, int(n % 5 < 3)) for n in range(250)] + [
        (None, 0),
        (251, None),
        (0, 1),
        (777, 0),
    ]
    docs_df = make_documents_df(spark, rows, "label")
    rules = learn_quality_rules(
        docs_df, make_labels_df(spark, "quality", label_rows), max_examples=200
    )
    predictions = collect_sorted_rows(
        apply_quality_rules(docs_df.filter("doc_id >= 250"), rules), "doc_id", "kept"
    )
    assert np.mean([kept == (n % 5 < 3) for n, kept in predictions]) >= 0.98
    assert (
        learn_quality_rules(
            docs_df.repartition(7), make_labels_df(spark, "quality", label_rows), 200
        )
        == rules
    )


def test_handles_empty_tables(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, EDGE_CASE_ROWS),
            make_labels_df(spark, "quality", []),
        )
        == KEEP_ALL
    )
    assert (
        collect_sorted_rows(apply_quality_rules(make_documents_df(spark, []), KEEP_ALL))
        == []
    )
