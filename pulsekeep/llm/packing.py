"""Shuffle large numbers of small entries as a few compressed Spark rows.

One Spark row per word or window would make the shuffle several times larger than the corpus.
Instead, a block packs all entries for the same destination into one payload (the `parcel` column).
This is efficient only when payloads are large enough, so a block emits at most `FAN_OUT` of them.
With more buckets than that, each payload is keyed by a range of adjacent buckets (the `lane`
column), and each subsequent shuffle repacks the payloads into narrower ranges.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import binary_array, byte_view, run_start_mask

PAYLOAD_SCHEMA = "lane bigint, parcel binary"
FAN_OUT = 1024
SHUFFLE_BLOCK_BYTES = 2 * 1024 * 1024

_ENTRIES_PER_BATCH = 250_000

Entries = Mapping[str, np.ndarray | pa.Array]


def pack(matrix: np.ndarray, extra: bytes = b"") -> bytes:
    """Compress an int64 matrix and optional extra bytes.

    Rows are delta-encoded, so compression is best when adjacent values are close.
    """
    deltas = matrix.astype(np.int64)
    deltas[:, 1:] -= matrix[:, :-1]
    zigzag = np.ascontiguousarray(deltas << 1 ^ deltas >> 63, "<i8")
    # Calling `tobytes` directly on a transposed view is several times slower than copying first.
    content = zigzag.view(np.uint8).reshape(-1, 8).T.copy().tobytes() + extra
    header = np.array([*matrix.shape, len(content)], "<u4").tobytes()
    return header + pa.compress(content, "zstd", asbytes=True)


def unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original matrix and extra bytes."""
    n_rows, n_columns, size = np.frombuffer(payload, "<u4", 3).tolist()
    content = np.frombuffer(pa.decompress(payload[12:], size, "zstd"), np.uint8)
    byte_planes = content[: 8 * n_rows * n_columns]
    extra = content[8 * n_rows * n_columns :]
    zigzag = byte_planes.reshape(8, -1).T.copy().view("<u8").reshape(n_rows, n_columns)
    deltas = (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64)
    # Copy the extra bytes: a view, even an empty one, would keep all of `content` in memory.
    return deltas.cumsum(axis=1), extra.copy()


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffle entries into `buckets`, with integer fields `numbers` and an optional `string` field."""

    buckets: int
    numbers: tuple[str, ...]
    string: str | None = None
    fan_out: int = FAN_OUT

    def send(self, entries: Entries) -> pa.RecordBatch:
        """Pack entries by their `bucket` field into `PAYLOAD_SCHEMA` rows. Runs on executors."""
        return self._parcels(entries, self._lane_widths()[0])

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle the payloads produced by `send` into one group per bucket."""
        for input_width, output_width in pairwise(self._lane_widths()):
            payloads = self._repack(payloads, input_width, output_width)
        return payloads.groupBy("lane")

    def open(self, group: pa.Table) -> Iterator[Entries]:
        """Yield a group's entries, unpacking one batch at a time to limit memory. Runs on executors."""
        batch, n_entries = [], 0
        for payload_number, payload in enumerate(group["parcel"], 1):
            batch.append(unpack(payload.as_py()))
            n_entries += batch[-1][0].shape[1]
            if n_entries >= _ENTRIES_PER_BATCH or payload_number == len(group):
                matrix, content = (
                    np.concatenate(parts, axis=-1) for parts in zip(*batch)
                )
                batch, n_entries = [], 0
                string_fields = (
                    {self.string: binary_array(content, matrix[-1])}
                    if self.string
                    else {}
                )
                yield dict(zip(("bucket", *self.numbers), matrix), **string_fields)

    def _lane_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _repack(
        self, payloads: DataFrame, input_width: int, output_width: int
    ) -> DataFrame:
        """Repack payloads into narrower bucket ranges.

        Each range is salted into as many groups as it has buckets, to keep groups small. The salt
        comes from the source partition id because a retried task may pack the same entries
        differently.
        """

        def repack_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [self._parcels(batch, output_width) for batch in self.open(group)]
            )

        salted = payloads.withColumn(
            "share", F.pmod(F.spark_partition_id(), F.lit(input_width))
        )
        return salted.groupBy("lane", "share").applyInArrow(
            repack_group, PAYLOAD_SCHEMA
        )

    def _parcels(self, entries: Entries, width: int) -> pa.RecordBatch:
        range_ids = np.asarray(entries["bucket"]).astype(np.int64) // width
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        matrix = np.empty(
            (1 + len(self.numbers) + bool(self.string), len(order)), np.int64
        )
        for row, name in zip(matrix, ("bucket", *self.numbers)):
            row[:] = np.asarray(entries[name])[order]
        content, offsets = np.empty(0, np.uint8), np.zeros(len(order) + 1, np.int64)
        if self.string:
            content, offsets = byte_view(entries[self.string].take(order))
            matrix[-1] = np.diff(offsets)
        run_starts = np.flatnonzero(run_start_mask(range_ids[order]))
        payloads = [
            pack(
                matrix[:, start:stop], content[offsets[start] : offsets[stop]].tobytes()
            )
            for start, stop in pairwise([*run_starts, len(order)])
        ]
        return pa.record_batch(
            {
                "lane": range_ids[order[run_starts]],
                "parcel": pa.array(payloads, "binary"),
            }
        )


def reduce_by_key(
    batches: Iterable[Entries], key: str, agg_func: str, *value_columns: str
) -> Entries:
    """Aggregate `value_columns` by `key` across all batches, using `agg_func` (`sum` or `min`)."""
    names, acc = [key, *value_columns], []
    for entries in batches:
        table = pa.concat_tables(
            [*acc, pa.table({name: entries[name] for name in names})]
        )
        aggregated = table.group_by(key, use_threads=False).aggregate(
            [(v, agg_func) for v in value_columns]
        )
        acc = [aggregated.rename_columns(names)]
    return {
        key: acc[0][key].combine_chunks(),
        **{v: acc[0][v].to_numpy() for v in value_columns},
    }
