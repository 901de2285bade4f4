import random
import re

import pytest

from pulsekeep.llm.license_templates import LICENSE_TEMPLATES
from pulsekeep.llm.licenses import MAX_TEMPLATE_CHARACTERS, scan_licenses
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.brute_force import make_ngrams
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_prose,
)


def test_distinguishes_each_template_from_similar_licenses_at_any_offset(spark):
    rng = random.Random(1)
    cases = [
        (name, text, offset)
        for name, text in LICENSE_TEMPLATES
        for offset in (0, 7, 63, 128)
    ]
    rows = [
        (n, f"{generate_prose(rng, offset)}\n{text.upper()}\n{generate_prose(rng, 20)}")
        for n, (_, text, offset) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "license"
    )
    assert actual == [(n, name) for n, (name, _, _) in enumerate(cases)]


@pytest.mark.parametrize("band_rows", [1, 2])
def test_lsh_bands_retrieve_exactly_the_notices_meeting_containment_threshold(
    spark, band_rows
):
    rng = random.Random(2)
    templates = [
        (f"L{n}", " ".join(f"t{n}w{k}" for k in range(n))) for n in (12, 17, 32, 53, 90)
    ]
    rows, expected = [], []
    for doc_id in range(200):
        name, text = rng.choice(templates)
        notice = apply_random_edits(rng, text, rng.randint(0, len(text.split()) // 8))
        rows.append(
            (
                doc_id,
                f"{generate_prose(rng, rng.randrange(300))} {notice} {generate_prose(rng, 9)}",
            )
        )
        template_shingles = set(make_ngrams(text.split(), 3))
        containment = len(
            template_shingles & set(make_ngrams(notice.split(), 3))
        ) / len(template_shingles)
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    scanned_df = scan_licenses(
        make_documents_df(spark, rows), templates, band_rows=band_rows
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert 50 < len(expected) < 190
    assert (
        collect_sorted_rows(matches_df, "doc_id", "license", "containment") == expected
    )


def test_widely_separated_notice_fragments_do_not_match(spark):
    gap = generate_prose(random.Random(3), 100)
    text = f"under the Apache License {gap} Apache License, Version 2.0"
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, text)]))
    ) == [(1, None, [])]


def test_reports_first_occurrence_of_each_notice_in_long_text(spark):
    text = (
        "word " * 200_000
        + "All rights reserved. Under the MIT License. All rights reserved."
    )
    ((license_name, matches),) = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, text)])), "license", "matches"
    )
    assert license_name == "MIT"
    assert [(m["start"], m["end"]) for m in matches] == [
        (200_003, 200_007),
        (200_000, 200_003),
    ]


def test_license_suppressed_by_overlapping_match_is_still_detected_elsewhere(spark):
    rng = random.Random(4)
    template_by_license = {
        name: text
        for name, text in sorted(LICENSE_TEMPLATES, key=lambda pair: len(pair[1]))
    }
    rows, expected = [], []
    for names in (["BSD-3-Clause", "BSD-2-Clause"], ["BSD-2-Clause", "BSD-3-Clause"]):
        for gap in (0, 1, 5, 20, 60, 150, 400, 2_000):
            words = ["word"] * rng.randrange(300)
            for name in names:
                notice_words = re.findall(r"[^\W_]+", template_by_license[name])
                expected.append(
                    (len(rows), name, len(words), len(words) + len(notice_words))
                )
                words += notice_words + ["word"] * gap
            rows.append((len(rows), " ".join(words)))
    matches_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert matches_df.columns == ["doc_id", "start", "end", "license", "containment"]
    assert collect_sorted_rows(
        matches_df, "doc_id", "license", "start", "end"
    ) == sort_rows(expected)


def test_scans_edge_case_rows_independently(spark):
    notices = [
        (doc_id, "Released under the MIT License.") for doc_id in (None, 9005, 7, 7)
    ]
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS + notices, "license", "matches", "shingle", "text_hash"
    )
    expected = [(doc_id, None) for doc_id, _ in EDGE_CASE_ROWS] + [
        (n, "MIT") for n, _ in notices
    ]
    assert collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "license"
    ) == sort_rows(expected)


def test_handles_empty_input_and_unusable_templates(spark):
    assert collect_sorted_rows(scan_licenses(make_documents_df(spark, []))) == []
    for templates in ([], [("short", "two words"), ("none", None)]):
        assert collect_sorted_rows(
            scan_licenses(make_documents_df(spark, [(1, "two words")]), templates)
        ) == [(1, None, [])]


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents_df(spark, []),
            [("huge", "x" * (MAX_TEMPLATE_CHARACTERS + 1))],
        )


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    plan = get_physical_plan(
        scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS)), capsys
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
