"""Parquet output tables with idempotent writes.

Spark retries a micro-batch if it stopped before committing it, and batch jobs may be rerun
manually. Stored data is never overwritten: a write either adds the missing data or is a
no-op. Each output assumes a single writer at a time.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pulsekeep.functions.times import bucket_index, utc_date
from pulsekeep.primitives.joins import null_safe_join, prefilter_by_keys, union_all
from pulsekeep.sources.paths import SharedPath
from pulsekeep.workspace import checkpoint_and_measure

_METADATA_FILE = "_note.json"
_TIERS = 5
_NEARBY_THRESHOLD_US = 10_000_000


class BatchPartitionedTable:
    """An append-only table with one `batch_no=N` partition per micro-batch.

    Empty batches are not stored unless `keep_empty` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        keep_empty: bool = False,
    ) -> None:
        self.root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.fieldNames()
        self._format = file_format
        self._keep_empty = keep_empty
        self._written: list[int] = []
        self._last_offered: int | None = None

    def batches(self) -> list[int]:
        return self.root.numbers()

    def latest(self, before: float = math.inf) -> int | None:
        """Return the highest stored batch number below `before`, or None if there is none."""
        if self._written and self._written[-1] < before:
            return self._written[-1]
        return max(
            (batch_no for batch_no in self.batches() if batch_no < before), default=None
        )

    def append(
        self,
        df: DataFrame,
        batch_no: int,
        note: Callable[[DataFrame], Any] | None = None,
    ) -> None:
        """Write a batch unless it already exists.

        `df` is evaluated either way, because that is what commits a stream's state. The optional
        `note` callback derives small JSON metadata from the written rows, to be stored with them.
        """
        last_batch_no = (
            self.latest() if self._last_offered is None else self._last_offered
        )
        if last_batch_no is not None and batch_no < last_batch_no:
            raise ValueError(
                f"{self.root} already holds batches after {batch_no}, so it belongs to "
                "another checkpoint; write to a new folder"
            )

        def write_staged(staging_dir: SharedPath) -> bool:
            observation = Observation()
            observed_df = df.select(*self.columns).observe(
                observation, F.count("*").alias("rows")
            )
            observed_df.write.format(self._format).save(str(staging_dir))
            should_commit = self._keep_empty or bool(observation.get.get("rows"))
            if should_commit and note:
                (staging_dir / _METADATA_FILE).write_json(
                    note(self._reader().load(str(staging_dir)))
                )
            return should_commit

        if self._batch_path(batch_no).create_once(write_staged):
            self._written.append(batch_no)
        self._last_offered = batch_no

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given stored batches (all by default), including the `batch_no` column."""
        batch_nos = self.batches() if batches is None else list(batches)
        if not batch_nos:
            return create_empty_df(self.root.spark, self._stored_schema)
        root = str(self.root)
        paths = root if batches is None else [f"{root}/batch_no={n}" for n in batch_nos]
        return self._reader().load(paths, basePath=root)

    def latest_note(self, before: float = math.inf) -> Any:
        """Return the metadata of the `latest` batch, or None if there is no batch."""
        batch_no = self.latest(before)
        return (
            None
            if batch_no is None
            else (self._batch_path(batch_no) / _METADATA_FILE).read_json()
        )

    def read_latest(self, before: float = math.inf) -> DataFrame:
        """Read only the `latest` batch, for tables that store a running summary."""
        batch_no = self.latest(before)
        return self.read([] if batch_no is None else [batch_no]).drop("batch_no")

    def forget_before(self, batch_no: int) -> None:
        """Delete batches before `batch_no`, but only those written by this instance."""
        while self._written and self._written[0] < batch_no:
            self._batch_path(self._written.pop(0)).remove()

    def _batch_path(self, batch_no: int) -> SharedPath:
        return self.root / f"batch_no={batch_no}"

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self._schema, StructField("batch_no", LongType())])

    def _reader(self) -> DataFrameReader:
        return self.root.spark.read.format(self._format).schema(self._stored_schema)


class VersionedTable:
    """A table whose entire contents are replaced atomically, with a single rename.

    A replaced version is deleted if this instance wrote it. Older versions are left for their
    owner to clean up and are listed by `superseded`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self._versions = BatchPartitionedTable(spark, path, schema, keep_empty=True)

    @property
    def version(self) -> int:
        """The number of replacements so far; an unwritten table is empty and at version 0."""
        return self._versions.latest() or 0

    def read(self) -> DataFrame:
        return self._versions.read_latest()

    def replace(self, df: DataFrame) -> None:
        self._versions.append(df, self.version + 1)
        self._versions.forget_before(self.version)

    def superseded(self) -> list[str]:
        return [
            f"{self._versions.root}/batch_no={n}" for n in self._versions.batches()[:-1]
        ]


class SlotPartitionedTable:
    """An append-only table partitioned by the integer `slot` column into `slot=N` directories.

    Reading specific slots opens only those partitions, regardless of table size. Appends are
    not idempotent, so callers must filter out rows that are already stored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, slot bigint")

    def slots(self) -> list[int]:
        return self._root.numbers()

    def append(self, df: DataFrame) -> None:
        """Append `df`, rebalanced so a small slot gets one file and a large one many tasks."""
        rebalanced_df = df.select(*self._schema.fieldNames()).hint("rebalance", "slot")
        rebalanced_df.write.partitionBy("slot").parquet(str(self._root), mode="append")

    def read(self, slots: Iterable[int] | None = None) -> DataFrame:
        """Read the given stored slots (all by default)."""
        root, spark = str(self._root), self._root.spark
        paths = [
            f"{root}/slot={slot}" for slot in (self.slots() if slots is None else slots)
        ]
        if not paths:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).option("basePath", root).parquet(*paths)


class UpsertTable:
    """A keyed merge-on-read table with tiered compaction.

    Each batch stores only its own rows. For each key, reads return the row with the highest
    `precedence` values, by default the row from the latest batch. Every `fan_in` batches are
    compacted into one batch in the next tier, and likewise for each higher tier. A read therefore
    opens few partitions, and a row is rewritten only a few times however long the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = ("batch_no",),
        fan_in: int = 16,
    ) -> None:
        self._tiers = [
            BatchPartitionedTable(spark, f"{path}/tier-{n}", schema)
            for n in range(_TIERS)
        ]
        self._key = key
        self._precedence = precedence
        self._fan_in = fan_in

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df`, unless it already contains data."""
        if not any(tier.batches() for tier in self._tiers):
            self._tiers[-1].append(df, -1)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert or replace the rows in `df` by key."""
        self._tiers[0].append(df, batch_no)
        # Exclude the current batch from compaction, since a retry must see the table without it.
        for level, (lower_tier, upper_tier) in enumerate(
            pairwise(self._tiers), start=1
        ):
            interval = self._fan_in**level
            if batch_no == 0 or batch_no % interval:
                break
            to_compact = [
                n for n in lower_tier.batches() if batch_no - interval <= n < batch_no
            ]
            upper_tier.append(self._merge(lower_tier.read(to_compact)), batch_no - 1)
            # Retain the just-compacted batches until the next compaction, for in-flight reads.
            lower_tier.forget_before(batch_no - interval)

    def versions(self, before: float = math.inf) -> DataFrame:
        """Return all stored row versions, including superseded ones, in batches below `before`."""
        tier_dfs, last_batch_no = [], -math.inf
        for tier in reversed(self._tiers):
            if batch_nos := [n for n in tier.batches() if last_batch_no < n < before]:
                tier_dfs.append(tier.read(batch_nos))
                last_batch_no = batch_nos[-1]
        return union_all(tier_dfs or [self._tiers[0].read([])])

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the merged table, optionally as it was before a recent batch."""
        return self._merge(self.versions(before))

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        columns = self._tiers[0].columns
        value_cols = [
            name for name in columns if name not in (*self._key, *self._precedence)
        ]
        latest_version = F.max(F.struct(*self._precedence, *value_cols)).alias("winner")
        merged_df = versions_df.groupBy(*self._key).agg(latest_version)
        return merged_df.select(*self._key, "winner.*").select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def append_missing(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows of `df` whose `key` is not yet in the Parquet table at `path`.

    `df` must be unique by `key`. If a write fails partway through, the next call completes it.
    """
    if (existing_df := _read_if_exists(df, path)) is not None:
        df = null_safe_join(df, existing_df.select(*key).distinct(), key, "anti")
    df.write.parquet(path, mode="append")


def append_missing_by_date(
    df: DataFrame, path: str, series_cols: Sequence[str], time_col: str, date_col: str
) -> None:
    """Like `append_missing`, for a large table partitioned by `date_col`.

    `date_col` is the UTC date of `time_col`. The key is `series_cols` plus `time_col`, all of
    which must be non-null. Only the time range covered by `df` is scanned, and only existing
    rows in the same series and time bucket as an incoming row are shuffled.
    """
    key = [time_col, *series_cols]
    time_us = F.unix_micros(time_col)
    if (existing_df := _read_if_exists(df, path)) is not None:
        df, time_range = checkpoint_and_measure(
            df, first=F.min(time_us), last=F.max(time_us)
        )
        bounds = [
            F.timestamp_micros(F.lit(time_range[k]).cast("bigint"))
            for k in ("first", "last")
        ]
        dates = [utc_date(F.unix_millis(bound)) for bound in bounds]
        overlap_df = existing_df.filter(
            F.col(date_col).between(*dates) & F.col(time_col).between(*bounds)
        )
        nearby_df = prefilter_by_keys(
            overlap_df, df, [*series_cols, bucket_index(time_us, _NEARBY_THRESHOLD_US)]
        )
        df = df.join(nearby_df.select(*key).distinct(), key, "anti")
    # Range partitioning by time keeps small dates in few files and splits large ones across tasks.
    df.repartitionByRange(*key).write.partitionBy(date_col).parquet(path, mode="append")


def _read_if_exists(template_df: DataFrame, path: str) -> DataFrame | None:
    spark = template_df.sparkSession
    if not SharedPath(spark, path).exists():
        return None
    return spark.read.schema(template_df.schema).parquet(path)
