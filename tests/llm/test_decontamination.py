import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsekeep.llm.decontamination import decontaminate
from pulsekeep.llm.suffix_automaton import SuffixAutomaton
from tests.builders import make_df, sort_rows, collect_sorted_rows
from tests.llm.brute_force import find_contamination, make_ngrams
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose

BENCHMARK_TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=14)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TOKEN_LISTS, max_size=5), TOKEN_LISTS, st.integers(1, 5))
def test_suffix_automaton_matches_brute_force(items, text, width):
    def find_matching_items(end, size):
        return [
            n
            for n, item in enumerate(items)
            if tuple(text[end - size : end]) in make_ngrams(item, size)
        ]

    expected = {
        (
            end,
            size,
            max(n for n in range(1, end + 1) if find_matching_items(end, n)),
            item_index,
        )
        for end in range(1, len(text) + 1)
        for size in range(1, end + 1)
        for item_index in find_matching_items(end, size)
        if size == min(width, len(items[item_index]))
    }
    matches = SuffixAutomaton(items, width).find_windows(text)
    assert {
        (*hit, item_index)
        for *hit, item_indices in matches
        for item_index in item_indices
    } == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 1_500])
def test_hits_match_brute_force_regardless_of_partition_size(spark, part_bytes):
    rng = random.Random(1)
    items = [
        (n, generate_prose(rng, rng.choice([3, 12, 13, 14, 60]), "fr"))
        for n in range(30)
    ]
    items += [
        (100, items[0][1]),
        (5, "twice"),
        (None, "without an id"),
        (101, None),
        (102, "?!"),
    ]

    def sample_excerpt():
        words = rng.choice(items[:30])[1].split()
        return rng.choice([" ", ", ", "_"]).join(
            words[rng.randrange(3) : rng.randint(10, 40)]
        )

    rows = [
        (
            n,
            f"{sample_excerpt()} {generate_prose(rng, n % 7)} {sample_excerpt().title()}",
        )
        for n in range(200)
    ]
    rows += EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows, "spans", "item_ids", "n_hit", "clean_text")
    results = decontaminate(
        docs_df, make_benchmark_df(spark, items), part_bytes=part_bytes
    ).collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in results
    )
    assert all((row.clean_text == row.text) == (row.n_hit == 0) for row in results)
    assert sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in results
    ) == sort_rows(find_contamination(rows, items))


def test_indexes_benchmark_without_collecting_to_driver(spark, monkeypatch):
    def fail_on_collect(*args, **kwargs):
        raise AssertionError("this belongs in a task")

    rows = [(n, f"item {n} {n} {n}") for n in range(12)]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, rows)
    with monkeypatch.context() as patch:
        for method_name in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patch.setattr(type(benchmark_df), method_name, fail_on_collect)
        result_df = decontaminate(docs_df, benchmark_df, part_bytes=60)
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == [
        (n, [str(n)]) for n, _ in rows
    ]


def test_threshold_boundaries_and_span_removal(spark):
    twelve_words, thirteen_words = (
        " ".join(BENCHMARK_TEXT.split()[:size]) for size in (12, 13)
    )
    texts = [
        twelve_words,
        thirteen_words + " x" * 247,
        thirteen_words + " x" * 248,
        f"é: {BENCHMARK_TEXT.upper()}. End",
    ]
    docs_df = make_documents_df(
        spark, enumerate([*texts, "x " * 1_500_000 + BENCHMARK_TEXT])
    )
    result_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_hit", "longest_match", "contaminated"
    ) == [
        (0, 0, 0, False),
        (1, 13, 13, True),
        (2, 13, 13, False),
        (3, 14, 14, True),
        (4, 14, 14, False),
    ]
    assert collect_sorted_rows(result_df.where("doc_id = 3"), "clean_text") == [
        ("é: . End",)
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_df(
        spark,
        [(1, BENCHMARK_TEXT[:27]), (2, BENCHMARK_TEXT[28:])],
        "doc_id bigint, text string",
    ).coalesce(1)
    assert collect_sorted_rows(
        decontaminate(docs_df, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])), "n_hit"
    ) == [(0,), (0,)]


def test_handles_empty_tables(spark):
    result_df = decontaminate(
        make_documents_df(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "contaminated") == [(14, False)]
    assert (
        collect_sorted_rows(
            decontaminate(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
            )
        )
        == []
    )
