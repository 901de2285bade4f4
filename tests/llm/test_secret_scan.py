"""Tests for secret scanning. All credentials are fake test values."""

import math
import random
import re

import pytest

from pulsekeep.llm.guess_cost import GuessModel
from pulsekeep.llm.secret_scan import scan_secrets
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

HEX_TOKEN = "0123456789abcdef" * 2


def scan_texts(spark, texts):
    return (
        scan_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def find_patterns_brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", m.span(2))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    findings += [
        ("access", m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    findings += [
        ("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1][0])


@pytest.mark.parametrize(
    "value, reading",
    [
        ("P@ssw0rd1987", "word:P@ssw0rd date:1987"),
        ("dragon24.12.1999", "word:dragon date:24.12.1999"),
        ("qwertyuiopzzzzzz", "walk:qwertyuiop repeat:zzzzzz"),
        ("1qaz2wsx", "walk:1qaz walk:2wsx"),
        ("k9Xk9Xk9Xmonkey", "repeat:k9Xk9Xk9X word:monkey"),
        ("x7Qmsummerj2V", "brute force:x7Qm word:summer brute force:j2V"),
        ("", ""),
    ],
)
def test_finds_min_cost_segmentation(value, reading):
    segments = GuessModel().cheapest_reading(value)
    assert (
        " ".join(f"{s.pattern}:{value[s.start : s.end]}" for s in segments) == reading
    )


def test_dynamic_programming_cost_matches_exhaustive_search():
    model, rng = GuessModel(), random.Random(1)
    for _ in range(200):
        value = "".join(
            rng.choices(["pass", "word", "asdf", "2011", "11", "x", "Q"], k=4)
        )
        matches = list(model.matches(value))

        def compute_min_cost(start):
            if start == len(value):
                return 0
            candidate_costs = [
                match.cost + compute_min_cost(match.end)
                for match in matches
                if match.start == start
            ]
            return min([1 + compute_min_cost(start + 1), *candidate_costs])

        assert math.isclose(model.cost(value), compute_min_cost(0))


def test_pattern_findings_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "paſſword",
        "toKen",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
    ]
    fragments += [
        "AKIA",
        "ABCDEFGH1234",
        "ABCDEFGH123",
        HEX_TOKEN,
        HEX_TOKEN[1:],
        "abcdefg",
        "é😀",
        " ",
        "\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2_000)]
    actual = [
        [(f.kind, (f.start, f.end)) for f in row.findings if f.kind != "guess"]
        for row in scan_texts(spark, texts)
    ]
    assert actual == [find_patterns_brute_force(text) for text in texts]


def test_password_heuristic_flags_only_hard_to_guess_values(spark):
    templates = [
        "pwd: {}",
        'passphrase => "{}"',
        "db://bob:{}@host",
        "--password {}",
        "My pwd is {}.",
    ]
    positive_texts = [template.format("k#9vT!x2Lq$7") for template in templates]
    negative_texts = [
        template.format(v)
        for template in templates
        for v in ("changeme", "*" * 20, "Summer2020!")
    ]
    negative_texts += [
        "The password is forgotten.",
        "A compass: northeastwards",
        "k#9vT!x2Lq$7",
    ]
    assert [
        row.redacted for row in scan_texts(spark, positive_texts + negative_texts)
    ] == [
        *(template.format("[REDACTED]") for template in templates),
        *(None for _ in negative_texts),
    ]


def test_redaction_merges_overlapping_findings_and_is_idempotent(spark):
    (row,) = scan_texts(
        spark, [f'é token = "{HEX_TOKEN}" and password=abcdefgh#9vT!x2 end']
    )
    assert [finding.kind for finding in row.findings] == [
        "assign",
        "hex",
        "assign",
        "guess",
    ]
    assert row.redacted == 'é token = "[REDACTED]" and password=[REDACTED] end'
    assert scan_texts(spark, [row.redacted])[0].findings == []


def test_handles_very_long_texts_and_values(spark):
    (row,) = scan_texts(spark, ["word " * 600_000 + "f" * 5_000_000])
    assert [(f.start, f.end, f.reading) for f in row.findings] == [
        (3_000_000, 8_000_000, "repeat")
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_secrets(
        make_documents_df(spark, EDGE_CASE_ROWS, "findings", "redacted")
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "findings", "redacted"
    ) == sort_rows((n, [], None) for n, _ in EDGE_CASE_ROWS)
    assert scan_texts(spark, []) == []
