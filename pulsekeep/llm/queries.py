"""Predefined reports that run each operator with standard settings on a data directory's corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.llm.cross_entropy import score_cross_entropy
from pulsekeep.llm.decontamination import decontaminate
from pulsekeep.llm.domains import (
    DomainClassifier,
    fit_domain_classifier,
    with_memberships,
)
from pulsekeep.llm.extraction import extract_main_text
from pulsekeep.llm.labelled import DEFAULT_SAMPLE_ROWS, sample_labelled_docs
from pulsekeep.llm.licenses import scan_licenses
from pulsekeep.llm.mixing import mix_to_targets
from pulsekeep.llm.near_duplicates import LshConfig, group_near_duplicates
from pulsekeep.llm.quality import apply_quality_rules, learn_quality_rules
from pulsekeep.llm.repeats import remove_repeats
from pulsekeep.llm.secret_scan import PATTERN_KINDS, scan_secrets
from pulsekeep.llm.tables import read_corpus_table
from pulsekeep.llm.toxicity import fit_toxicity_model, score_toxicity
from pulsekeep.primitives.joins import lookup

# Target token proportions for `domain_mixture`, which uses languages as domains.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices in each document, best match first."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the result of rules learned from the quality labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes in 50-byte windows duplicated from earlier documents, and hash the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 25% holdout set."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much more each document resembles those labelled good than the overall corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    positive_labels = labels.dropna().filter(F.col("quality") == 1).distinct()
    return score_cross_entropy(
        lookup(docs, positive_labels, ["doc_id"], "left"), F.col("quality") == 1
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that domain token proportions match `TARGET_WEIGHTS`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_language_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    classified_docs = with_memberships(docs, classifier)
    return mix_to_targets(
        classified_docs.select("doc_id", "source", "n_tokens", "memberships"),
        TARGET_WEIGHTS,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of pattern matches.

    For `PATTERN_KINDS` the span covers the full match, so an assignment's span starts at the name.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column, index: Column) -> Column:
        is_pattern_match = finding["kind"].isin(*PATTERN_KINDS)
        start = F.when(is_pattern_match, finding["match_start"]).otherwise(
            finding["start"]
        )
        label = F.concat_ws(":", finding["kind"], start, finding["end"])
        sort_keys = [
            start.alias("start"),
            (~is_pattern_match).alias("is_added"),
            index.alias("place"),
        ]
        return F.struct(*sort_keys, label.alias("label"))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["label"], ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_findings(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 85% shingle similarity and flag the document to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, LshConfig(min_percent=85))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and summarize those items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fit_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for the `TARGET_WEIGHTS` domains on `lang` in a bounded labelled sample."""
    examples = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    sample = sample_labelled_docs(examples, labels, "quality", DEFAULT_SAMPLE_ROWS)
    return fit_domain_classifier(sample, TARGET_WEIGHTS)
