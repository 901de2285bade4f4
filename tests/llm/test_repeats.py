import os.path
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsekeep.llm import repeats
from pulsekeep.llm.anchors import find_anchor_runs
from pulsekeep.llm.repeats import remove_repeats
from pulsekeep.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def assert_matches_brute_force(spark, rows, width=50, **options):
    docs_df = make_documents_df(spark, rows, "kept", "spans", "text_hash", "size")
    results = remove_repeats(docs_df, width, **options).collect()
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in results)
    assert sort_rows(
        (r.doc_id, list(map(tuple, r.spans)), r.kept) for r in results
    ) == sort_rows(remove_repeated_spans(rows, width))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 255]), max_size=120),
    st.sampled_from([3, 17, 200]),
)
def test_two_stage_suffix_sort_and_lcp_array_match_brute_force(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_each_window_has_one_content_defined_anchor():
    rng = random.Random(1)
    base_text = generate_prose(rng, 9_000).encode()
    texts = [
        base_text,
        b"",
        base_text[13:],
        b"x" * 49,
        b"x" * 50,
        b"x" * 99,
        base_text[:500],
    ]
    runs = find_anchor_runs(pa.array(texts), 50)
    concatenated = b"".join(texts)
    anchor_by_window = {}
    assert np.bincount(runs.owner, runs.windows).tolist() == [
        max(len(t) - 49, 0) for t in texts
    ]
    for start, num_windows, anchor in zip(runs.start, runs.windows, runs.anchor):
        for offset in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(concatenated[offset : offset + 50], anchor)
                == anchor
            )


def test_removes_only_repeats_of_earlier_documents_that_meet_min_length(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (5, f"{passage}-{passage}"),
        (6, f"({passage[:49]})"),
        (7, f"[[{passage}]]"),
    ]
    rows += [(1, passage[:25]), (2, passage[25:])]
    actual = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "n_removed", "kept"
    )
    assert [row for row in actual if row[1]] == [(7, 50, b"[[]]")]


@pytest.mark.parametrize(
    "width, layout", [(50, {}), (50, {"bucket_bytes": 2_000, "fan_out": 5}), (8, {})]
)
def test_copied_edited_and_spliced_texts_match_brute_force(spark, width, layout):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, 80, lang) for lang in ("en", "de", "fr") for _ in range(10)
    ]
    texts += ["ab" * 300, "a" * 700, "ba" * 40, "\0" * 60, "\0" * 70, "a" * 55]
    for _ in range(150):
        first_text, second_text = rng.sample(texts, 2)
        spliced_text = (
            first_text[: rng.randrange(300)] + second_text[rng.randrange(300) :]
        )
        texts.append(
            rng.choice(
                [
                    first_text,
                    apply_random_edits(rng, first_text, 1),
                    spliced_text or first_text,
                ]
            )
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, texts[0]),
        (9005, texts[1]),
        (9005, texts[2][5:]),
        rows[3],
        (2**63 - 1, texts[4]),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, width, **layout)


def test_passage_shared_by_all_documents_is_partitioned_per_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PROBE_STEP", 2)
    rng = random.Random(3)
    passage = generate_prose(rng, 15)
    rows = [
        (n, f"{generate_prose(rng, 6)} {passage} {generate_prose(rng, 6)}")
        for n in range(1_500)
    ]
    assert len(repeats._find_common_anchors(make_documents_df(spark, rows), 50)) > 0
    assert_matches_brute_force(spark, rows)


def test_searches_very_long_texts_without_truncation(spark):
    rng = random.Random(4)
    long_text = generate_prose(rng, 120_000)
    suffix = generate_prose(rng, 30)
    assert_matches_brute_force(
        spark, [(1, suffix), (2, long_text + suffix), (3, long_text[7:])]
    )


def test_handles_very_long_single_byte_runs(spark):
    rows = [(1, "a" * 5_000_000), (2, "b" + "a" * 4_000_000)]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows)), "n_removed"
    ) == [(0,), (4_000_000,)]


def test_handles_empty_input_and_null_or_short_texts(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "short"), (3, "short")])
