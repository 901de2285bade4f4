import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekeep.llm.domains import fit_domain_classifier, with_memberships
from pulsekeep.llm.mixing import mix_to_targets, repeat_copies
from tests.builders import make_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 200, lang), lang)
        for lang in ["en"] * 30 + ["de"] * 10 + ["fr"]
    ]
    training_df = make_df(
        spark, [*rows, (None, "es"), ("text", None)], "text string, domain string"
    )
    return fit_domain_classifier(training_df, ["en", "de", "es"])


def make_domain_documents(spark, token_counts, memberships):
    """Build documents with the given token counts and membership weights for domains a, b and c."""
    rows = [
        (n, int(n_tokens), *map(float, weights))
        for n, (n_tokens, weights) in enumerate(zip(token_counts, memberships))
    ]
    df = make_df(
        spark, rows, "doc_id bigint, n_tokens bigint, a double, b double, c double"
    )
    return df.selectExpr(
        "doc_id", "n_tokens", "map('a', a, 'b', b, 'c', c) AS memberships"
    )


def collect_rates(mixed_df):
    return np.array(
        [rate for _, rate in collect_sorted_rows(mixed_df, "doc_id", "rate")]
    )


def test_memberships_are_confident_for_single_domain_texts_and_fall_back_to_priors(
    spark, classifier
):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, 50),
        generate_prose(rng, 50) + " " + generate_prose(rng, 200_000, "de"),
        None,
    ]
    result_df = with_memberships(
        make_documents_df(spark, enumerate(texts), "n_tokens"), classifier
    )
    english_row, german_row, null_text_row = result_df.orderBy("doc_id").collect()
    assert english_row.memberships["en"] > 0.99 and german_row.memberships["de"] > 0.99
    assert (german_row.n_tokens, null_text_row.n_tokens) == (200_050, 0)
    assert null_text_row.memberships == pytest.approx(
        {"en": 0.75, "de": 0.25}, abs=0.01
    )


def test_expected_token_totals_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(3)
    token_counts = rng.integers(1, 500, 3_000)
    memberships = rng.dirichlet([0.3, 0.1, 0.05], 3_000)
    mixed_df = mix_to_targets(
        make_domain_documents(spark, token_counts, memberships),
        {"a": 1, "b": 2, "c": 2},
        500_000,
    )
    rates = collect_rates(mixed_df)
    assert (rates * token_counts) @ memberships == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.01
    )
    assert rates.min() == 0 and rates.max() <= 8
    copies = np.array(
        [copies for _, copies in collect_sorted_rows(mixed_df, "doc_id", "copies")]
    )
    assert np.abs(copies - rates).max() < 1
    assert copies @ token_counts == pytest.approx(500_000, rel=0.03)
    assert collect_sorted_rows(repeat_copies(mixed_df), "doc_id", "copy_no") == [
        (n, copy_no) for n, count in enumerate(copies) for copy_no in range(count)
    ]


@pytest.mark.parametrize(
    "weights, expected",
    [
        ({"a": 1, "b": 1}, [0.625, 50 / 19, 0]),
        ({"a": 1, "b": 1, "absent": 5}, [0.625, 50 / 19, 0]),
        ({"a": 1, "c": 1}, [0.625, 0, 50]),
        ({"absent": 1}, [1, 1, 1]),
    ],
)
def test_hard_memberships_give_target_to_actual_ratios_within_bounds(
    spark, weights, expected
):
    mixed_df = mix_to_targets(
        make_domain_documents(spark, [80, 19, 1], np.eye(3)), weights
    )
    assert collect_rates(mixed_df) == pytest.approx(expected)


@pytest.mark.filterwarnings("error:the mixture misses")
def test_upsamples_rare_domain_to_target(spark):
    token_counts = np.array([9_000, 990, 10])
    memberships = np.array([[0.99, 0.01, 0], [0.02, 0.98, 0], [0.03, 0.02, 0.95]])
    mixed_df = mix_to_targets(
        make_domain_documents(spark, token_counts, memberships),
        {"a": 3, "b": 1, "c": 1},
    )
    assert (collect_rates(mixed_df) * token_counts) @ memberships == pytest.approx(
        [6_000, 2_000, 2_000], rel=1e-3
    )


def test_warns_when_max_rate_prevents_reaching_target(spark):
    with pytest.warns(UserWarning, match="c has 8 tokens for a target of 50"):
        mixed_df = mix_to_targets(
            make_domain_documents(spark, [80, 19, 1], np.eye(3)),
            {"a": 1, "c": 1},
            max_rate=8,
        )
    assert collect_rates(mixed_df) == pytest.approx([0.625, 0, 8])


def test_warns_when_target_is_infeasible(spark):
    with pytest.warns(UserWarning, match="b has 10 tokens for a target of 50"):
        mix_to_targets(
            make_domain_documents(spark, [100], [[0.9, 0.1, 0]]), {"a": 1, "b": 1}
        )


def test_edge_case_rows_get_positive_rate_unless_blank(spark, classifier, capsys):
    docs_df = with_memberships(
        make_documents_df(spark, EDGE_CASE_ROWS, "rate", "copies", "memberships"),
        classifier,
    )
    mixed_df = mix_to_targets(docs_df, {"en": 1, "de": 1})
    assert collect_sorted_rows(
        mixed_df.select("doc_id", F.col("rate") > 0)
    ) == sort_rows(
        (doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_ROWS
    )
    plans = get_physical_plan(docs_df, capsys) + get_physical_plan(mixed_df, capsys)
    assert not re.search("Python|Pandas|Arrow|Join", plans)


def test_handles_empty_training_set_and_empty_input(spark, classifier):
    untrained_classifier = fit_domain_classifier(
        make_df(spark, [], "text string, domain string"), ["en"]
    )
    mixed_df = mix_to_targets(
        with_memberships(make_documents_df(spark, [(1, "word")]), untrained_classifier),
        {"en": 1},
    )
    assert collect_sorted_rows(mixed_df, "rate", "copies") == [(1.0, 1)]
    empty_df = with_memberships(make_documents_df(spark, []), classifier)
    assert collect_sorted_rows(mix_to_targets(empty_df, {"en": 1})) == []
