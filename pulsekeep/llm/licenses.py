"""Detect license notices with MinHash LSH over sliding windows, using DataFrame functions.

A template *matches* when one window of a text contains enough of its distinct word shingles.
Templates are grouped into size classes, and each class uses windows of twice its stride, so a
notice fits entirely in some window even if a few words were inserted. Shingles that occur in no
template of the class cannot contribute to containment and are dropped from the windows. This can
only increase their similarity to the templates, and avoids computing signatures for ordinary prose.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekeep.llm.columns import eval_once
from pulsekeep.llm.license_templates import LICENSE_TEMPLATES
from pulsekeep.primitives.joins import null_safe_join
from pulsekeep.workspace import checkpoint

# Limits the size of the broadcast tables derived from the templates.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_INSERTION_SLACK_FACTOR = 1.25
_TEXT_KEY = ["doc_id", "text_hash"]
_WINDOW_KEY = [*_TEXT_KEY, "stride", "window"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    band_rows: int = 1,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each row's `doc_id`, its best `license` or null, and all its `matches`, best first.

    `templates` are (license, text) pairs. Words are case-insensitive runs of letters and digits.
    A match has a `license`, a `containment` score, and `start` and `end` word offsets. When
    matches overlap, the better one is kept. Each license is then reported at its best remaining
    position, with ties broken by the earliest. The number of bands, each of `band_rows` hashes, is
    chosen so that even the least similar matching window is missed with at most `miss_probability`.

    Null and empty texts, and templates shorter than a shingle, match nothing. Rows with a null
    or duplicate id are scanned independently. Other columns are ignored.
    """
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan at most {MAX_TEMPLATE_CHARACTERS} template characters at a time"
        )
    profiles = _profile_templates(
        docs.sparkSession, templates, shingle_words, min_containment
    )
    profiles = checkpoint(_with_band_counts(profiles, band_rows, miss_probability))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    windows = _windows(_explode_shingles(texts, _TEXT_KEY, shingle_words), profiles)
    matches = _verify_candidates(
        _find_candidates(windows, profiles, band_rows), profiles
    )
    joined = null_safe_join(
        texts.drop("text"), _select_best_matches(matches), _TEXT_KEY, "left"
    )
    return joined.select(
        "doc_id",
        F.get("matches", 0)["license"].alias("license"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _explode_shingles(texts: DataFrame, keys: list[str], width: int) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    n_shingles = F.greatest(F.size("words") - width + 1, F.lit(0))
    shifted_words = [
        F.slice("words", i + 1, n_shingles).alias(f"word{i}") for i in range(width)
    ]
    shingle = F.concat_ws(" ", *[f"parts.word{i}" for i in range(width)])
    return (
        texts.select(*keys, words.alias("words"))
        .select(
            *keys, F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "parts")
        )
        .select(*keys, "position", shingle.alias("shingle"))
    )


def _profile_templates(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    width: int,
    min_containment: float,
) -> DataFrame:
    """Compute each template's `shingles`, the number `needed` to match, and its class's `stride`.

    `offsets` maps each shingle to its `first` and `last` position in the template.
    """
    pairs = F.lit([list(pair) for pair in templates]).cast("array<array<string>>")
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    texts = template_rows.withColumns(
        {"license": F.col("pair")[0], "text": F.col("pair")[1]}
    )
    stride = F.pow(
        F.lit(2), F.ceil(F.log2(F.sum("uses") * _INSERTION_SLACK_FACTOR))
    ).cast("int")
    offset = F.struct(F.min("position").alias("first"), F.max("position").alias("last"))
    offsets = F.map_from_entries(F.collect_list(F.struct("shingle", "offset")))
    return (
        _explode_shingles(texts, ["template", "license"], width)
        .groupBy("template", "license", "shingle")
        .agg(offset.alias("offset"), F.count("*").alias("uses"))
        .groupBy("template", "license")
        .agg(offsets.alias("offsets"), stride.alias("stride"))
        .withColumn("shingles", F.map_keys("offsets"))
        .withColumn("needed", F.ceil(F.round(F.size("shingles") * min_containment, 9)))
        .withColumn("shingle_words", F.lit(width))
    )


def _with_band_counts(
    profiles: DataFrame, band_rows: int, miss_probability: float
) -> DataFrame:
    """Solve (1 - similarity ** rows) ** bands <= miss_probability for each class's worst case."""
    max_union_size = 2 * F.col("stride") + F.size("shingles") - F.col("needed")
    collision_probability = F.pow(F.col("needed") / max_union_size, band_rows)
    bands = F.ceil(math.log(miss_probability) / F.log1p(-collision_probability)).cast(
        "int"
    )
    by_stride = Window.partitionBy("stride")
    return profiles.withColumns(
        {
            "bands": F.max(bands).over(by_stride),
            "least_needed": F.min("needed").over(by_stride),
        }
    )


def _windows(shingles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return windows with enough shingles to match, listing shingles and positions in `places`."""
    vocabulary = profiles.select(
        "stride", "bands", "least_needed", F.explode("shingles").alias("shingle")
    ).distinct()
    last_window = F.floor(F.col("position") / F.col("stride"))
    return (
        shingles.join(F.broadcast(vocabulary), "shingle")
        .withColumn(
            "window",
            F.explode(F.sequence(F.greatest(last_window - 1, F.lit(0)), last_window)),
        )
        .groupBy(*_WINDOW_KEY, "bands", "least_needed")
        .agg(
            F.array_sort(F.collect_set(F.struct("position", "shingle"))).alias("places")
        )
        .filter(F.size("places") >= F.col("least_needed"))
    )


def _explode_band_keys(shingles: Column, band_rows: int) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle, band, F.lit(row)))
        )

    def band_key(band: Column) -> Column:
        return F.xxhash64(
            "stride", band, *[min_hash(band, row) for row in range(band_rows)]
        )

    return F.explode(F.transform(F.sequence(F.lit(1), "bands"), band_key)).alias(
        "band_key"
    )


def _find_candidates(
    windows: DataFrame, profiles: DataFrame, band_rows: int
) -> DataFrame:
    """Join each window to the templates that share at least one LSH band key with it."""
    index = profiles.select(
        "template", _explode_band_keys(F.col("shingles"), band_rows)
    )
    probes = windows.select(
        *_WINDOW_KEY, "places", _explode_band_keys(F.col("places.shingle"), band_rows)
    )
    return (
        probes.join(F.broadcast(index), "band_key")
        .drop("band_key", "window")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Verify each occurrence with an exact count of shared shingles. Better matches sort first."""

    def with_offset(occurrence: Column) -> Column:
        return occurrence.withField(
            "offset", F.try_element_at("offsets", occurrence["shingle"])
        )

    hits = F.filter(
        F.transform("places", with_offset), lambda hit: hit["offset"].isNotNull()
    )
    n_shared = _count_distinct_shingles(F.col("notice"))
    n_missing = F.size("shingles") - n_shared
    match = F.struct(
        (n_missing - n_shared).alias("rank"),
        F.array_min("notice.position").alias("start"),
        (F.array_max("notice.position") + F.col("shingle_words")).alias("end"),
        "license",
        (n_shared / F.size("shingles")).alias("containment"),
    )
    return (
        candidates.join(F.broadcast(profiles), "template")
        .filter(
            F.size(F.array_intersect("places.shingle", "shingles")) >= F.col("needed")
        )
        .withColumn("notice", F.explode(eval_once(hits, _split_notices)))
        .select(*_TEXT_KEY, match.alias("match"))
    )


def _count_distinct_shingles(hits: Column) -> Column:
    return F.size(F.array_distinct(hits["shingle"]))


def _split_notices(hits: Column) -> Column:
    """Split a window's hits into notices, so that a match does not extend into an adjacent one.

    If the template text repeats, the hits are split wherever the template offset stops advancing,
    and each run that matches on its own is a notice. Otherwise all hits form a single notice.
    """

    def is_boundary(i: Column) -> Column:
        offset_resets = (
            F.get(hits, i)["offset"]["last"] <= F.get(hits, i - 1)["offset"]["first"]
        )
        return (i == 0) | (i == F.size(hits)) | offset_resets

    def split_at(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries) - 1)
        return F.transform(
            ends, lambda end, i: F.slice(hits, boundaries[i] + 1, end - boundaries[i])
        )

    unambiguous_hits = F.filter(
        hits, lambda hit: hit["offset"]["first"] == hit["offset"]["last"]
    )
    has_repeats = F.size(unambiguous_hits) > _count_distinct_shingles(unambiguous_hits)
    runs = eval_once(
        F.filter(F.sequence(F.lit(0), F.size(hits)), is_boundary), split_at
    )
    matching_runs = F.filter(
        runs, lambda run: _count_distinct_shingles(run) >= F.col("needed")
    )
    return F.when(has_repeats & (F.size(matching_runs) > 0), matching_runs).otherwise(
        F.array(hits)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the best match per license for each text, after resolving overlaps."""
    by_license = _resolve_overlaps(matches).groupBy(*_TEXT_KEY, "match.license")
    best_matches = by_license.agg(F.min("match").alias("match"))
    ranked = F.array_sort(F.collect_list("match"))
    match_list = F.transform(ranked, lambda match: match.dropFields("rank"))
    return best_matches.groupBy(*_TEXT_KEY).agg(match_list.alias("matches"))


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Keep the best of any overlapping matches, since related licenses share most of their text.

    Matches are selected greedily by rank, so a discarded match never suppresses another. Each
    cluster of overlapping matches is resolved separately, which avoids an all-pairs comparison
    of the notices in a long text.
    """

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["start"] < match["end"]) & (match["start"] < other["end"])

        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    by_start = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    max_previous_end = F.max("match.end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_matches = F.aggregate(
        "ranked", F.slice("ranked", 1, 0), append_if_disjoint
    )
    return (
        matches.withColumn("start", F.col("match.start"))
        .withColumn("apart", F.col("start") >= max_previous_end)
        .withColumn("chain", F.count_if("apart").over(by_start))
        .groupBy(*_TEXT_KEY, "chain")
        .agg(F.array_sort(F.collect_set("match")).alias("ranked"))
        .select(*_TEXT_KEY, F.explode(disjoint_matches).alias("match"))
    )
