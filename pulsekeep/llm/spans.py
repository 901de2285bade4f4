"""Utilities for merging spans and removing them from a block of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pulsekeep.llm.arrays import (
    binary_array,
    byte_view,
    expand_group_indices,
    list_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Spans:
    """Half-open intervals [`start`, `end`), each within the text at index `owner`."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Build spans from one `SPANS_TYPE` list per text, treating null as an empty list."""
        owner, _ = expand_group_indices(lists.value_lengths().fill_null(0).to_numpy())
        spans = lists.flatten()
        return cls(
            owner, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )

    def merged(self) -> Self:
        """Sort spans and merge overlapping or adjacent ones, as the other methods require."""
        if not len(self.owner):
            return self
        shift = self.owner.astype(np.int64) * (int(self.end.max()) + 1)
        order = np.argsort(shift + self.start, kind="stable")
        shift, start = shift[order], self.start[order]
        max_end = np.maximum.accumulate(shift + self.end[order])
        gaps = np.flatnonzero((shift + start)[1:] > max_end[:-1])
        first = np.append(0, gaps + 1)
        last = np.append(gaps, len(order) - 1)
        return type(self)(
            self.owner[order][first], start[first], max_end[last] - shift[last]
        )

    def covered(self, num_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.owner, self.end - self.start, num_texts).astype(
            np.int64
        )

    def to_lists(self, num_texts: int) -> pa.Array:
        spans = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return list_array(spans, np.bincount(self.owner, minlength=num_texts))

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return each text with its spans removed. Span offsets must be in bytes."""
        data, offsets = byte_view(texts)
        boundaries = np.column_stack([self.start, self.end]) + offsets[self.owner, None]
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return binary_array(
            data[keep_mask], np.diff(offsets) - self.covered(len(texts))
        )
