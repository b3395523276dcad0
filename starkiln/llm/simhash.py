"""Near-duplicate detection using SimHash, with meet-in-the-middle ball hashing to find similar fingerprints.

Two fingerprints within a given Hamming distance share a variant at most half that distance (rounded up) from each.
Every distinct fingerprint therefore emits its Hamming ball of variants, 2081 for a maximum distance of four, and a
shuffle co-locates matching variants.

The shuffle key is the XOR-folded variant. XOR folding is linear, so all variants of a fingerprint that share a key
can be shuffled as one row and expanded by the receiving task: 79 rows instead of 2081 with a 12-bit key. The key
depends on every bit, so a large cluster of near duplicates is spread across many keys, limiting skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from starkiln.llm.components import component_roots, find_local_roots
from starkiln.llm.documents import document_key, join_decisions
from starkiln.llm.texts import Spans, Texts, map_texts
from starkiln.operators.joins import lookup_join
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import stage, stage_and_measure

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# The key width scales with the corpus so a task expands about this many variants at a time. Results are unaffected.
VARIANTS_PER_KEY = 1 << 18
MIN_KEY_BITS = 12
LINKS_PER_BATCH = 1 << 18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash whose bits are those set in over half of the XXH64 hashes of the word shingles.

    Only A to Z are lowercased, words are joined by one space, and repeated shingles count each time. A text with
    fewer than `shingle_words` words is a single shingle. A text that is null or has no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(text, lambda texts: _fingerprints(texts, shingle_words), "bigint")


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for each row.

    Fingerprints are connected if they differ in at most `max_distance` bits; texts without words are not special-cased.
    Duplicate rows are preserved, and rows that share an id are connected only through their texts. A row with a null
    id still connects other rows, and `component_id` is null only if every id in the component is null. Other columns
    are ignored, and empty input gives an empty result.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    min_ids_df = stage(
        members_df.groupBy("root").agg(F.min("key.doc_id").alias("component_id")),
        "lowest-ids",
    )
    return lookup_join(members_df, min_ids_df, "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to the single row with the smallest id, keeping all columns.

    Null ids sort last and ties are broken by a hash of the row, so the result is deterministic.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    matched_df = join_decisions(
        docs_df,
        stage(members_df.groupBy("root").agg(min_key.alias("key")), "kept"),
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    return (
        matched_df.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


def near_duplicate_links(
    df: DataFrame, num_fingerprints: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `child` to `parent` edges that give the same connected components as all near-duplicate pairs.

    `df` must contain `num_fingerprints` distinct values of `fingerprint`.
    """
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"max_distance must lie from 0 to {BITS}")
    ball = HammingBall(max_distance, num_fingerprints)
    num_partitions = max(
        shuffle_partitions(df.sparkSession), (1 << ball.key_bits) // 1024
    )
    exploded_df = df.repartition(num_partitions, "fingerprint").select(
        "fingerprint",
        explode(lit(np.array(list(ball.flips_by_shift), np.int64))).alias("shift"),
    )
    variant_key = ball.folded_column(col("fingerprint")).bitwiseXOR(col("shift"))
    keyed_df = exploded_df.select(variant_key.alias("variant_key"), "fingerprint")
    partitioned_df = keyed_df.repartition(
        num_partitions, "variant_key"
    ).sortWithinPartitions("variant_key")
    return partitioned_df.mapInArrow(ball.links, "child bigint, parent bigint")


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, and the `root` fingerprint that identifies its connected component."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = stage(
        docs_df.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    distinct_df, metrics = stage_and_measure(
        hashed_df.select("fingerprint").distinct(), "distinct", count=count("*")
    )
    roots_df = component_roots(
        near_duplicate_links(distinct_df, metrics["count"], max_distance)
    )
    joined_df = lookup_join(
        hashed_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return stage(
        joined_df.withColumn("root", coalesce("root", "fingerprint")), "members"
    )


def _fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    data, shingles = _shingles(texts, shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles.contents(data), repeat(SEED)), "<u8"
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(shingles.owners * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > texts.total(shingles.owners)[:, None]
    return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())


def _shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, Spans]:
    """Return a buffer of lowercased words, each followed by one space, and the shingle spans within it."""
    words, byte_mask = texts.words(), texts.in_word()
    data = np.frombuffer(bytearray(texts.data).lower(), np.uint8)
    data[words.ends], byte_mask[words.ends] = ord(" "), True
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    word_counts = texts.total(words.owners)
    stops = (
        np.arange(len(words.owners))
        + np.minimum(word_counts, shingle_words)[words.owners]
    )
    starts = np.flatnonzero(stops <= np.cumsum(word_counts)[words.owners])
    return data[byte_mask], Spans(
        offsets[starts], offsets[stops[starts]] - 1, words.owners[starts]
    )


class HammingBall:
    """Bit-flip masks that generate a fingerprint's variants, grouped by their XOR delta (shift) on the folded key."""

    def __init__(self, max_distance: int, num_fingerprints: int):
        self.max_distance = max_distance
        radii = range(math.ceil(max_distance / 2) + 1)
        masks = [
            sum(1 << bit for bit in bits)
            for radius in radii
            for bits in combinations(range(BITS), radius)
        ]
        self.key_bits = max(
            MIN_KEY_BITS,
            (num_fingerprints * len(masks) // VARIANTS_PER_KEY).bit_length(),
        )
        masks_by_shift = defaultdict(list)
        for mask, shift in zip(masks, self.folded(np.array(masks, np.uint64)).tolist()):
            masks_by_shift[shift].append(mask)
        self.flips_by_shift = dict(sorted(masks_by_shift.items()))
        self._shifts = np.array(list(self.flips_by_shift), np.uint64)
        self._flips = np.array(
            [mask for group in self.flips_by_shift.values() for mask in group],
            np.uint64,
        )
        self._sizes = np.array([len(group) for group in self.flips_by_shift.values()])

    def folded(self, values: np.ndarray) -> np.ndarray:
        chunks = (values >> np.uint64(start) for start in range(0, BITS, self.key_bits))
        return reduce(np.bitwise_xor, chunks) & np.uint64((1 << self.key_bits) - 1)

    def folded_column(self, value: Column) -> Column:
        chunks = (
            shiftrightunsigned(value, start) for start in range(0, BITS, self.key_bits)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
            (1 << self.key_bits) - 1
        )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert rows sorted by variant key into batches of edges, dropping redundant edges within each batch."""
        buffered_pairs, num_pairs = [], 0
        for key, fingerprints in _group_consecutive_keys(batches):
            buffered_pairs.append(
                self._verified_pairs(*self._variants(key, fingerprints))
            )
            num_pairs += buffered_pairs[-1].shape[1]
            if num_pairs >= LINKS_PER_BATCH:
                yield _spanning_links(buffered_pairs)
                buffered_pairs, num_pairs = [], 0
        if num_pairs:
            yield _spanning_links(buffered_pairs)

    def _variants(
        self, key: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all variants of `fingerprints` that fold to `key`, and the source fingerprint of each."""
        groups = np.searchsorted(
            self._shifts, self.folded(fingerprints) ^ np.uint64(key)
        )
        sizes = self._sizes[groups]
        mask_indices = np.arange(sizes.sum()) + np.repeat(
            np.cumsum(self._sizes)[groups] - np.cumsum(sizes), sizes
        )
        sources = np.repeat(fingerprints, sizes)
        return sources ^ self._flips[mask_indices], sources

    def _verified_pairs(self, variants: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Pair fingerprints that share a variant with the one nearest to it, keeping pairs within `max_distance`.

        If two fingerprints are within `max_distance` via this variant, the nearest is also within that distance of
        both, so connectivity is preserved.
        """
        sorted_variants = np.sort(variants)
        shared_variants = sorted_variants[1:][
            sorted_variants[1:] == sorted_variants[:-1]
        ]
        if not shared_variants.size:
            return np.empty((2, 0), np.uint64)
        is_shared = (
            shared_variants.take(
                np.searchsorted(shared_variants, variants), mode="clip"
            )
            == variants
        )
        variants = variants[is_shared]
        sources = sources[is_shared]
        order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
        variants = variants[order]
        sources = sources[order]
        nearest = sources[np.searchsorted(variants, variants)]
        is_match = (sources != nearest) & (
            np.bitwise_count(sources ^ nearest) <= self.max_distance
        )
        return np.stack([sources[is_match], nearest[is_match]])


def _group_consecutive_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    key, chunks = None, []
    for batch in batches:
        keys, starts = np.unique(batch["variant_key"].to_numpy(), return_index=True)
        runs = np.split(batch["fingerprint"].to_numpy().view(np.uint64), starts[1:])
        for next_key, run in zip(keys.tolist(), runs):
            if chunks and next_key != key:
                yield key, np.concatenate(chunks)
                chunks = []
            key = next_key
            chunks.append(run)
    if chunks:
        yield key, np.concatenate(chunks)


def _spanning_links(pairs: list[np.ndarray]) -> pa.RecordBatch:
    nodes, roots = find_local_roots(*np.hstack(pairs).view(np.int64))
    return pa.record_batch({"child": nodes, "parent": roots}).filter(nodes != roots)
