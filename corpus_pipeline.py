"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which
it may read the `labels` and `benchmark` tables. All stages but the last preserve the input
columns, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.llm.decontamination import decontaminate
from pulsekeep.llm.domains import with_memberships
from pulsekeep.llm.mixing import mix_to_targets, repeat_copies
from pulsekeep.llm.near_duplicates import drop_near_duplicates
from pulsekeep.llm.queries import TARGET_WEIGHTS, fit_language_classifier
from pulsekeep.llm.secret_scan import scan_secrets
from pulsekeep.llm.tables import read_corpus_table
from pulsekeep.llm.toxicity import fit_toxicity_model, score_toxicity
from pulsekeep.workspace import create_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the toxicity labels.

    Only the text is scored. Null and empty texts are kept; without labels, all rows are kept.
    """
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_nest_input_columns(docs), model)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% shingle similarity, keeping the row with the smallest ID in each group.

    Duplicate IDs collapse to one row. Rows with no ID or no words never count as duplicates.
    """
    return drop_near_duplicates(_nest_input_columns(docs)).select("row.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those below the threshold.

    Only the text is checked. Null and empty texts pass through unchanged.
    """
    checked_df = decontaminate(
        _nest_input_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    clean_text = F.when(F.col("n_hit") > 0, F.col("clean_text"))
    return _unnest_with_updated_text(
        checked_df.filter(~F.col("contaminated")), clean_text
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and clean rows are unchanged."""
    return _unnest_with_updated_text(
        scan_secrets(_nest_input_columns(docs)), F.col("redacted")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each domain's token share matches `TARGET_WEIGHTS`.

    Adds `n_tokens`, `memberships`, `rate`, `copies` and `copy_no`, overwriting them if present.
    Null and empty texts are dropped. Without labelled examples, all remaining rows are kept once.
    """
    classifier = fit_language_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return repeat_copies(
        mix_to_targets(with_memberships(docs, classifier), TARGET_WEIGHTS)
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", remove_benchmarks),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to shared scratch storage."""
    scratch_dir = create_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid collisions with operator output columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unnest_with_updated_text(nested_df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the input columns, updating `text` and `n_chars` where `new_text` is not null."""
    row = F.col("row").withField("text", F.coalesce(new_text, "row.text"))
    if "n_chars" in nested_df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.coalesce(F.length(new_text), "row.n_chars"))
    return nested_df.select(row.alias("row")).select("row.*")
