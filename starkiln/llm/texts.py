"""Texts as flat numpy arrays, for the operators that look at every byte or word inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Working arrays take some fifty times the size of their texts, so batches are cut into slices of this size.
SLICE_BYTES = 1 << 19


class Spans(NamedTuple):
    """Byte ranges in ascending order, each with the number of the text that owns it."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def contents(self, data: np.ndarray) -> Iterator[bytes]:
        return map(
            data.tobytes().__getitem__,
            map(slice, self.starts.tolist(), self.ends.tolist()),
        )


class Texts:
    """Whole texts, end to end in `data`. A line feed follows each, so no word or line runs into the next text."""

    def __init__(self, column: pa.Array):
        ended = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = np.frombuffer(
            ended.buffers()[1], np.int32, len(ended) + 1
        ).astype(np.int64)
        self.data = np.frombuffer(ended.buffers()[2], np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> list[str]:
        """The texts themselves, with U+FFFD for bytes that aren't UTF-8."""
        whole = Spans(self.offsets[:-1], self.offsets[1:] - 1, np.arange(len(self)))
        return [text.decode(errors="replace") for text in whole.contents(self.data)]

    def in_word(self) -> np.ndarray:
        """For each byte, whether it is other than ASCII white space."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self) -> Spans:
        edges = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        return self.spans(edges[0::2], edges[1::2])

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == 0x0A)
        return self.spans(np.append(0, ends[:-1] + 1), ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.repeat(np.arange(len(self)), self.count(starts)))

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def total(
        self, owners: np.ndarray, amounts: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum whole amounts, one each by default, per owning text."""
        return np.bincount(owners, amounts, minlength=len(self)).astype(np.int64)


def slice_batch(
    column: pa.Array, sizes: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Cut a batch into runs of rows whose sizes add up to about `slice_size`. No row is ever cut."""
    slice_numbers = (
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    )
    firsts = np.flatnonzero(np.diff(slice_numbers, prepend=-1)).tolist()
    return (column[first:stop] for first, stop in pairwise([*firsts, len(column)]))


def iter_text_slices(column: pa.Array) -> Iterator[Texts]:
    """All texts of a batch, slice by slice; null reads as empty."""
    return map(Texts, slice_batch(column, pc.binary_length(column)))


def map_texts(
    text: Column | str, compute: Callable[[Texts], pa.Array], returns: str
) -> Column:
    """The column of type `returns` that `compute` derives from the texts, one value for each."""

    @arrow_udf(returns)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_text_slices(batch))

    return per_text((col(text) if isinstance(text, str) else text).cast("string"))
