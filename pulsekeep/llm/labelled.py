"""Bounded, deterministic samples of labelled documents for training classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.primitives.joins import lookup

DEFAULT_SAMPLE_ROWS = 20_000
_LABEL_ROW_BYTES = 64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` ids by hash and return their documents with a boolean `label` column.

    Labels with a null id or value are ignored. If an id has conflicting labels, true takes
    precedence.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return lookup(
        docs.drop("label"),
        sampled_labels,
        ["doc_id"],
        table_bytes=max_rows * _LABEL_ROW_BYTES,
    )


def collect_examples(
    examples: DataFrame, feature_cols: list[str], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's numeric features and labels, in an order independent of partitioning.

    At most `max_rows` rows are collected, even if ids are duplicated.
    """
    ordered = examples.orderBy(F.xxhash64("doc_id"), *feature_cols).limit(max_rows)
    rows = ordered.select(*feature_cols, "label").collect()
    matrix = np.array(rows, float).reshape(len(rows), len(feature_cols) + 1)
    return matrix[:, :-1], matrix[:, -1] > 0
