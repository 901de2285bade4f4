"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `NAME.parquet`, with all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
