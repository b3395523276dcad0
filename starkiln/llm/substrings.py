"""Substring deduplication by content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and chunk boundaries are placed at its local minima
(Bjørner et al., "Content-dependent chunking for differential compression", 2010). A boundary depends only on
the few dozen bytes around it, so a passage produces the same chunks regardless of its position, and an
insertion affects only nearby chunks. Chunks are compared by a 128-bit digest. The first occurrence of each is
kept, and sufficiently long runs of duplicate chunks are removed.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from starkiln.llm.documents import KEY_TYPE, document_key, unpack_rows, join_decisions
from starkiln.llm.hashing import splitmix64
from starkiln.llm.texts import Spans, Texts, iter_text_slices
from starkiln.sources.scratch import stage

# One fixed random value per byte. Each step shifts the hash by one bit, so a 16-bit hash covers the last 16 bytes.
GEAR = splitmix64(np.arange(256)).astype(np.uint16)

CHUNK_SCHEMA = (
    f"key {KEY_TYPE}, start int, stop int, digest_high bigint, digest_low bigint"
)
CLEANED_SCHEMA = "text string, spans array<struct<start: bigint, length: bigint>>"
CLEANED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": "int64", "length": "int64"})),
    }
)
WHOLE_WORDS = re.compile(rb"(?<!\S)\S.*\s", re.DOTALL)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about twice `min_bytes`.

    A chunk can be shorter than `min_bytes` only at either end of a text or after a forced split at `max_bytes`.
    """

    min_bytes: int = 20
    max_bytes: int = 160

    def __post_init__(self):
        if not 1 <= self.min_bytes <= self.max_bytes:
            raise ValueError("min_bytes must lie from 1 to max_bytes")

    def chunks(self, texts: Texts) -> Spans:
        """Return chunk spans that cover every text without gaps."""
        starts = np.union1d(texts.offsets[:-1], self._content_cuts(texts))
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - 1
        ends = np.minimum(np.append(starts[1:], len(texts.data)), text_ends)
        split_counts = -((starts - ends) // self.max_bytes)
        split_indices = np.arange(split_counts.sum()) - np.repeat(
            np.cumsum(split_counts) - split_counts, split_counts
        )
        starts = np.repeat(starts, split_counts) + split_indices * self.max_bytes
        return texts.spans(
            starts, np.minimum(starts + self.max_bytes, np.repeat(ends, split_counts))
        )

    def _content_cuts(self, texts: Texts) -> np.ndarray:
        """Return the offsets whose hash is the leftmost minimum within `min_bytes` on either side.

        Boundaries that would depend on bytes from an adjacent text are excluded.
        """
        radius = self.min_bytes
        hashes = gear_hashes(texts.data)
        if len(hashes) <= 2 * radius:
            return np.empty(0, np.int64)
        minima = _window_minima(hashes, radius)
        centres = hashes[radius:-radius]
        cuts = radius + np.flatnonzero(
            (centres < minima[: -radius - 1]) & (centres <= minima[radius + 1 :])
        )
        text_ids = np.searchsorted(texts.offsets, cuts, "right") - 1
        lookback = radius + 8 * GEAR.itemsize
        return cuts[
            (cuts - lookback >= texts.offsets[text_ids])
            & (cuts + radius + 1 < texts.offsets[text_ids + 1])
        ]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR[byte]` at every byte, in four passes that each double the window size."""
    hashes = GEAR[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def remove_repeated_passages(
    documents: DataFrame, min_passage_bytes: int = 80, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove passages from `text` that occur earlier in the corpus, preserving all rows and columns.

    Occurrences are ordered by `doc_id` (nulls first), then by position in the text. A passage is a run of
    duplicate chunks totalling at least `min_passage_bytes`, trimmed to word boundaries; about one chunk of
    duplicate text remains at either end. `removed_spans` lists each passage's zero-based `start` and `length` in
    code points of the original text, and `removed_chars` is their total length. Existing columns with these
    names are overwritten.

    Null and empty texts are unchanged, and long texts are chunked in full. Rows with the same id and text are
    treated as one document: all are kept and get the same result. Empty input produces an empty result.
    """
    duplicates = _find_duplicate_chunks(documents, chunker).groupBy("key")
    ranges = stage(
        duplicates.agg(sort_array(collect_set(array("start", "stop"))).alias("ranges")),
        "repeats",
    )

    @arrow_udf(CLEANED_SCHEMA)
    def remove_passages_udf(texts: pa.Array, duplicate_ranges: pa.Array) -> pa.Array:
        cleaned = (
            (
                _remove_passages(
                    text.as_py(),
                    _merge_into_passages(chunks.as_py(), min_passage_bytes),
                )
                if chunks.is_valid
                else None
            )
            for text, chunks in zip(texts.cast(pa.large_binary()), duplicate_ranges)
        )
        return pa.array(cleaned, CLEANED_ARROW_TYPE, size=len(texts))

    cleaned = remove_passages_udf(when(isnotnull("ranges"), col("row.text")), "ranges")
    spans = coalesce("cleaned.spans", array())
    return unpack_rows(
        join_decisions(documents, ranges).withColumn("cleaned", cleaned),
        text=coalesce("cleaned.text", "row.text"),
        removed_chars=aggregate(
            spans["length"], lit(0).cast("long"), lambda total, length: total + length
        ),
        removed_spans=spans,
    )


def _find_duplicate_chunks(documents: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the `key`, `start` and `stop` of every chunk except the first occurrence of each digest.

    Duplicates within a batch are flagged before the shuffle and salted by position to avoid skew. However
    frequent a chunk is, at most one occurrence per batch is ranked in its digest's window partition.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _chunk_and_flag_duplicates(batch, chunker)

    texts = documents.select(document_key().alias("key"), col("text").cast("string"))
    chunks = texts.mapInArrow(chunk_batches, f"{CHUNK_SCHEMA}, repeats boolean")
    salted_digest = when(col("repeats"), xxhash64("key", "start")).otherwise(
        col("digest_high")
    )
    rank = F.rank().over(
        Window.partitionBy("digest_high", "digest_low").orderBy("key", "start")
    )
    ranked = chunks.withColumn("digest_high", salted_digest).withColumn("rank", rank)
    return ranked.filter(col("repeats") | (col("rank") > 1)).select(
        "key", "start", "stop"
    )


def _chunk_and_flag_duplicates(
    batch: pa.RecordBatch, chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's chunks, with `repeats` flagging duplicates of an earlier chunk in the same batch."""
    positions, digests, row_offset = [], [], 0
    for texts in iter_text_slices(batch["text"]):
        chunks = chunker.chunks(texts)
        text_starts = texts.offsets[chunks.owners]
        positions.append(
            np.array(
                [
                    chunks.owners + row_offset,
                    chunks.starts - text_starts,
                    chunks.ends - text_starts,
                ],
                np.int32,
            )
        )
        digests.append(
            b"".join(map(xxhash.xxh3_128_digest, chunks.contents(texts.data)))
        )
        row_offset += len(texts)
    rows, starts, stops = np.hstack(positions)
    high, low = (
        np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2).T
    )
    ranks = _document_ranks(batch["key"])[rows]
    order = np.lexsort((ranks, low, high))
    order = order[ranks[order] >= 0]
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
    columns = {
        "start": starts,
        "stop": stops,
        "digest_high": high,
        "digest_low": low,
        "repeats": is_duplicate,
    }
    for indices in np.array_split(np.flatnonzero(ranks >= 0), len(positions)):
        values = {name: column[indices] for name, column in columns.items()}
        yield pa.record_batch({"key": batch["key"].take(rows[indices]), **values})


def _document_ranks(keys: pa.StructArray) -> np.ndarray:
    """Return each row's rank by key in Spark's sort order, or -1 if it duplicates an earlier row's key."""
    sort_keys = [(field.name, "ascending") for field in keys.type]
    order = pc.sort_indices(
        keys, sort_keys=sort_keys, null_placement="at_start"
    ).to_numpy()
    ordered = keys.take(order).to_pylist()
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = [
        -1 if rank and key == ordered[rank - 1] else rank
        for rank, key in enumerate(ordered)
    ]
    return ranks


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window `values[start:start + width]`."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_into_passages(chunks: list[list[int]], min_bytes: int) -> list[list[int]]:
    """Merge sorted byte ranges that are adjacent or overlap, and return those of at least `min_bytes`."""
    runs: list[list[int]] = []
    for start, stop in chunks:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = stop
        else:
            runs.append([start, stop])
    return [[start, stop] for start, stop in runs if stop - start >= min_bytes]


def _remove_passages(text: bytes, passages: list[list[int]]) -> dict | None:
    """Return the cleaned text and the removed spans, or None if nothing was removed."""
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, stop in (_shrink_to_boundaries(text, *passage) for passage in passages):
        if start < stop:
            segments.append(text[byte_offset:start].decode(errors="replace"))
            length = len(text[start:stop].decode(errors="replace"))
            spans.append({"start": char_offset + len(segments[-1]), "length": length})
            byte_offset = stop
            char_offset = char_offset + len(segments[-1]) + length
    return (
        {
            "text": "".join(segments) + text[byte_offset:].decode(errors="replace"),
            "spans": spans,
        }
        if spans
        else None
    )


def _shrink_to_boundaries(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """Shrink a byte range to word boundaries.

    Falls back to UTF-8 character boundaries if at least half the range would be lost, as in scripts without spaces.
    """
    if words := WHOLE_WORDS.search(text, start, stop):
        end = stop if stop == len(text) else words.end()
        if 2 * (end - words.start()) > stop - start:
            return words.start(), end
    while start < stop and text[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop
