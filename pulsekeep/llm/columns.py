"""Column expression helpers for document text."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `func` uses it, even inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name.

    The struct is wrapped in `explode` so that filter pushdown cannot make Spark evaluate it twice.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    exploded = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return (
        exploded.drop(*exploded.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
