"""Tests for the built-in report queries, run against the sample data."""

import html
import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsekeep.llm import queries
from tests.builders import collect_sorted_rows
from tests.llm import brute_force


def table(folder, name, *columns):
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def texts(data_dir):
    return table(data_dir, "documents", "doc_id", "text")


def test_license_scan_flags_documents_with_license_notice(spark, data_dir, texts):
    actual = collect_sorted_rows(
        queries.license_scan(spark, data_dir).select("doc_id", F.isnotnull("license"))
    )
    assert actual == [
        (n, bool(re.search("[Ll]icense|rights reserved", text))) for n, text in texts
    ]


def test_quality_rules_agree_with_labels(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    predictions = dict(
        collect_sorted_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    is_correct = [
        predictions[n] == label
        for n, label in table(data_dir, "labels", "doc_id", "quality")
        if n in predictions
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_html_extraction_returns_article_text(spark, data_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (n, extract_article_text(page))
        for n, page in table(data_dir, "pages", "page_id", "html")
    ]
    assert (
        collect_sorted_rows(queries.html_extraction(spark, data_dir), "page_id", "text")
        == expected
    )


def test_suffix_array_dedup_matches_brute_force(spark, data_dir, texts):
    byte_lengths = {n: len(text.encode()) for n, text in texts}
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            n,
            byte_lengths[n],
            byte_lengths[n] - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for n, spans, deduplicated in brute_force.remove_repeated_spans(texts)
    ]


def test_toxicity_scores_have_high_precision_and_recall_on_holdout_set(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    scored_rows = collect_sorted_rows(
        queries.toxicity_scores(spark, folder), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, held_out, _ in scored_rows
    )
    labels = dict(table(folder, "labels", "doc_id", "toxic"))
    pairs = [
        (labels[n], predicted)
        for n, held_out, predicted in scored_rows
        if held_out and n in labels
    ]
    assert pairs.count((1, 1)) > 9 * max(pairs.count((1, 0)), pairs.count((0, 1)))


def test_cross_entropy_difference_ranks_high_quality_documents_first(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = dict(
        collect_sorted_rows(
            queries.cross_entropy_difference(spark, data_dir), "doc_id", "score"
        )
    )
    label_rows = table(data_dir, "labels", "doc_id", "quality")
    good_scores, bad_scores = (
        [scores[n] for n, quality in label_rows if quality == label] for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.9 * len(
        good_scores
    ) * len(bad_scores)


def test_domain_mixture_meets_target_weights(spark, data_dir):
    mixed_df = queries.domain_mixture(spark, data_dir)
    total_tokens = mixed_df.agg(F.sum("n_tokens")).first()[0]
    memberships_df = mixed_df.select("rate", "n_tokens", F.explode("memberships"))
    shares_df = memberships_df.groupBy("key").agg(
        F.expr("sum(rate * n_tokens * value)") / total_tokens
    )
    assert dict(shares_df.collect()) == pytest.approx(queries.TARGET_WEIGHTS, abs=1e-3)


def test_secret_scan_reports_spans_and_their_digest(spark, data_dir, texts):
    actual = collect_sorted_rows(
        queries.secret_scan(spark, data_dir), "doc_id", "n_hex", "spans", "base_sha256"
    )
    assert [row[:2] for row in actual] == [
        (n, len(re.findall("[0-9a-f]{32,}", text))) for n, text in texts
    ]
    for _, _, spans, digest in actual:
        pattern_spans = [
            span for span in spans.split(",") if not span.startswith("guess:")
        ]
        assert digest == sha256(",".join(pattern_spans).encode()).hexdigest()


def test_secret_scan_reports_full_matches_ordered_by_start_offset(spark, tmp_path):
    # These credentials are fake test values.
    hex_token = "0123456789abcdef" * 2
    cases = [
        (f'é😀 token = "{hex_token}"', (1, 0, 1), "assign:3:44,hex:12:44"),
        ("API_KEY:AKIAABCDEFGH1234", (1, 1, 0), "assign:0:24,access:8:24"),
        (f"{hex_token}apikey=abcdefgh", (1, 0, 1), "hex:0:33,assign:32:47"),
        ("password=abcdefg", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_table = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _, _ in cases]}
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert collect_sorted_rows(queries.secret_scan(spark, str(tmp_path))) == [
        (n, *counts, sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    ]


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    groups_df = queries.near_duplicate_groups(spark, data_dir).drop("kept")
    assert collect_sorted_rows(groups_df) == brute_force.find_near_duplicate_groups(
        texts, 85
    )


def test_benchmark_contamination_matches_brute_force(spark, data_dir, texts):
    expected = []
    items = table(data_dir, "benchmark", "item_id", "text")
    for n, n_words, spans, item_ids in brute_force.find_contamination(texts, items):
        n_hit = sum(end - start for start, end in spans)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                n,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, data_dir))
        == expected
    )
