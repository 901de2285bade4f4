import random

import numpy as np
import pyarrow as pa
import pytest

from pulsekeep.llm import near_duplicates
from pulsekeep.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from pulsekeep.llm.shingles import ShingleSets
from pulsekeep.primitives.joins import BROADCAST_LIMIT_SETTING
from pulsekeep.session import overriding
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def assert_matches_brute_force(spark, rows, lsh_config):
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows, "kept", "digest", "low", "node"), lsh_config
    )
    expected = find_near_duplicate_groups(rows, lsh_config.min_percent)
    assert collect_sorted_rows(groups_df) == sort_rows(
        (n, size, root, n == root) for n, size, root in expected
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture
def work(monkeypatch):
    """Count the candidate pairs sent to verification and the bucket members compared in tiles."""
    counts = {"_confirm": 0, "_compare_in_tiles": 0}

    def wrap_with_row_counter(name, func):
        def wrapper(rows, *args):
            counts[name] += rows.count()
            return func(rows, *args)

        return wrapper

    for name in counts:
        monkeypatch.setattr(
            near_duplicates,
            name,
            wrap_with_row_counter(name, getattr(near_duplicates, name)),
        )
    return counts


def test_tensored_lsh_uses_few_hashes_and_half_keys_collide_at_expected_rate():
    lsh_config = LshConfig(min_percent=80)
    assert lsh_config.collections == 21
    texts = [
        make_numbered_words(1_000 * n + shift, 1_000 * n + 94 + shift)
        for n in range(500)
        for shift in (0, 10)
    ]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    half_keys = shingle_sets.half_keys(
        shingle_sets.hashes(), lsh_config.collections, lsh_config.hashes_per_collection
    )
    collision_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collision_counts.min() >= 2
    assert np.mean(collision_counts) / lsh_config.collections == pytest.approx(
        0.8**3, abs=0.02
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 89)),
        (3, make_numbered_words(0, 77)),
    ]
    rows += [(4, make_numbered_words(500, 604)), (5, make_numbered_words(500, 588))]
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), LshConfig(min_percent=85)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]


@pytest.mark.parametrize(
    "percent, tile_rows, broadcast", [(80, 128, "1000000"), (85, 4, "0")]
)
def test_clusters_near_threshold_match_brute_force(
    spark, percent, tile_rows, broadcast
):
    rng, texts = random.Random(percent), []
    for size in (2, 3, 10, 40, 120):
        variants = [generate_prose(rng, rng.randint(100, 200))]
        for _ in range(size):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
            )
        texts += variants
    passage = generate_prose(rng, 60)
    texts += [f"{passage} {generate_prose(rng, rng.randint(1, 25))}" for _ in range(80)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += [
        (9005, texts[0]),
        (9005, texts[-1]),
        (9004, texts[-2]),
        (None, texts[5]),
        rows[9],
    ]
    with overriding(spark, {BROADCAST_LIMIT_SETTING: broadcast}):
        assert_matches_brute_force(
            spark, rows + EDGE_CASE_ROWS, LshConfig(percent, tile_rows=tile_rows)
        )


def test_handles_length_case_and_whitespace_variations(spark):
    long_text = generate_prose(random.Random(1), 150_000)
    texts = ["a b", " A\n\tB ", "ab", "a b c", "É", "é", "x " * 5, "x " * 9, "x " * 4]
    texts += [long_text, long_text + " end", long_text[: len(long_text) // 2]]
    assert_matches_brute_force(spark, list(enumerate(texts)), LshConfig())


def test_comparisons_scale_linearly_for_large_groups_and_common_passages(spark, work):
    rng = random.Random(2)
    source = generate_prose(rng, 200)
    passage = generate_prose(rng, 60)
    texts = [source] * 2_000 + [
        apply_random_edits(rng, source, 1) for _ in range(2_000)
    ]
    texts += [
        f"{passage} {make_numbered_words(30 * n, 30 * n + 20)}" for n in range(4_000)
    ]
    groups_df = group_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n * (n >= 4_000)) for n in range(8_000)
    ]
    assert work["_confirm"] < len(texts) and work["_compare_in_tiles"] < len(texts)


def test_variants_just_below_threshold_skip_pairwise_comparison_with_large_group(
    spark, monkeypatch
):
    def make_variant(n, num_edits):
        edit_positions = range(5 + n % 30, 190, 38)[:num_edits]
        return " ".join(
            f"x{n}" if position in edit_positions else f"w{position}"
            for position in range(200)
        )

    def compare_small_buckets_only(members_df, lsh_config):
        assert members_df.filter(members_df["size"] > lsh_config.tile_rows).isEmpty()
        return original_compare(members_df, lsh_config)

    original_compare = near_duplicates._compare_in_tiles
    monkeypatch.setattr(
        near_duplicates, "_compare_in_tiles", compare_small_buckets_only
    )
    rows = [(n, make_variant(n, 1 if n < 1_000 else 5)) for n in range(2_000)]
    groups = collect_sorted_rows(
        group_near_duplicates(make_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert groups == [(n, n * (n >= 1_000)) for n in range(2_000)]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9007, "ONE ID")], "kept", "count", "row"
    )
    expected_rows = {row for row in EDGE_CASE_ROWS if row != (9005, "with two texts")}
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == sort_rows(
        (*row, *["clash"] * 3) for row in expected_rows
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []
