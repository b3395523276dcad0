"""Byte-level BPE using dynamic programming over prefixes. Produces the same token ids as tiktoken.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, i.e. encodes to itself
in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix therefore has a unique
valid last token: the one ending there that is compatible with the last token of the preceding prefix. Building this
table takes linear time, even for a megabyte without spaces, and it stays valid when bytes are appended or truncated.

Each task deduplicates and sorts the pieces of its texts and encodes them with a single table, so shared prefixes are
computed only once. Neither encoding nor decoding requires a shuffle.
"""

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starkiln.llm.texts import Texts, slice_batch

# Pre-tokenizes text into pieces that are encoded separately: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not recognize them and splits them as symbols.
NEW_LETTER_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEW_LETTERS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEW_LETTER_RANGES
)
# Check one wide range first so that most characters skip the test against all the narrow ranges.
NEW_LETTER = re.compile(f"[{NEW_LETTERS[0]}-{NEW_LETTERS[-1]}](?<=[{NEW_LETTERS}])")

NO_TOKEN = -1
ID_LISTS = pa.list_(pa.int32())

# Bytes of text encoded per batch, and the entry count (about 70 MB) at which the automaton is reset.
ENCODE_BATCH_SIZE = 4 << 20
AUTOMATON_ENTRIES = 1_000_000
COMPARED_BYTES = 32


class Vocabulary:
    """BPE tokens in merge order: the 256 single bytes, followed by tokens that each merge two earlier ones."""

    def __init__(self, tokens: Sequence[bytes]):
        if sorted(tokens[:256]) != [bytes([byte]) for byte in range(256)]:
            raise ValueError("the first 256 tokens must be the single bytes")
        self.tokens = list(tokens)
        self.longest = max(map(len, tokens))
        self.ranks = {token: rank for rank, token in enumerate(tokens[:256])}
        self.beginnings = {
            token[:length] for token in tokens for length in range(len(token) + 1)
        }
        self._merges: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, token in enumerate(tokens[256:], 256):
            splits = (
                (self.ranks.get(token[:pos]), self.ranks.get(token[pos:]))
                for pos in range(1, len(token))
            )
            merge_pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self.stay_apart(*pair)
                ),
                None,
            )
            if merge_pair is None:
                raise ValueError(
                    f"no merge of earlier tokens gives token {rank}, {token!r}"
                )
            self.ranks[token], self._merges[merge_pair], self._halves[rank] = (
                rank,
                rank,
                merge_pair,
            )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have a merge that
        takes priority over the one just undone. Ties between equal ranks go to the leftmost merge.
        """
        rank_limit = len(self.tokens)
        while left != NO_TOKEN:
            if self._merges.get((left, right), rank_limit) < rank_limit:
                return False
            if max(left, right) < 256:
                break
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return True


class PrefixTable:
    """Tracks the last token of every prefix of a byte sequence, with support for appending and truncating.

    An Aho-Corasick automaton finds the tokens ending at each byte. Its state is the longest suffix of the input that
    is also a token prefix. States are built lazily, and compatibility checks between tokens are cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._automaton: dict[bytes, tuple] = {}
        self._may_follow: dict[int, dict[int, bool]] = defaultdict(dict)
        self.entries = 0
        self._last_tokens, self._states = [NO_TOKEN], [self._state_after(b"")]

    def append(self, data: bytes) -> None:
        table, states = self._last_tokens, self._states
        suffix, transitions, matches = states[-1]
        for byte in data:
            state = transitions.get(byte) or transitions.setdefault(
                byte, self._state_after(suffix + bytes([byte]))
            )
            states.append(state)
            suffix, transitions, matches = state
            for token, offset, cache in matches:
                is_compatible = cache.get(table[offset])
                if is_compatible is None:
                    is_compatible = cache[table[offset]] = self._vocabulary.stay_apart(
                        table[offset], token
                    )
                    self.entries += 1
                if is_compatible:
                    table.append(token)
                    break

    def cut_to(self, length: int) -> None:
        del self._last_tokens[length + 1 :], self._states[length + 1 :]

    def ids(self) -> list[int]:
        """Return the token ids of the full byte sequence by backtracking from its last token."""
        table, lengths = self._last_tokens, self._lengths
        ids, end = [], len(table) - 1
        while end:
            ids.append(token := table[end])
            end -= lengths[token]
        ids.reverse()
        return ids

    def _state_after(self, suffix: bytes) -> tuple:
        """Get or create the state for `suffix`: its bytes, transitions and the tokens ending there, longest first."""
        self.entries += 4
        while suffix not in self._vocabulary.beginnings:
            suffix = suffix[1:]
        if suffix not in self._automaton:
            tokens = (
                self._vocabulary.ranks.get(suffix[start:])
                for start in range(len(suffix))
            )
            matches = [
                (token, -self._lengths[token], self._may_follow[token])
                for token in tokens
                if token is not None
            ]
            self._automaton[suffix] = suffix, {}, matches
        return self._automaton[suffix]


class PrefixEncoder:
    """Per-task encoder that converts texts to Arrow lists of token ids."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(pattern)
        self._table = PrefixTable(vocabulary)

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        return self._encode_split(map(self._split, texts))

    def reencode(
        self, previous_ids: Sequence[list[int]], texts: Sequence[str]
    ) -> pa.ListArray:
        """Encode edited texts, reusing the ids of the unchanged pieces before and after each edit."""
        edits = [
            self._around_edit(ids, text)
            for ids, text in zip(previous_ids, texts, strict=True)
        ]
        changed_ids = self._encode_split(pieces for _, pieces, _ in edits).to_pylist()
        return pa.array(
            [
                prefix + middle + suffix
                for (prefix, _, suffix), middle in zip(edits, changed_ids)
            ],
            ID_LISTS,
        )

    def _split(self, text: str) -> list[str]:
        masked, num_replacements = NEW_LETTER.subn("\N{REPLACEMENT CHARACTER}", text)
        if num_replacements or self._pattern.groups:
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]
        return self._pattern.findall(text, concurrent=False)

    def _around_edit(
        self, ids: list[int], text: str
    ) -> tuple[list[int], list[str], list[int]]:
        """Return the ids of the unchanged prefix, the changed pieces of `text`, and the ids of the unchanged suffix."""
        tokens = [self._vocabulary.tokens[token] for token in ids]
        old = self._split(b"".join(tokens).decode())
        new = self._split(text)
        head = _common_prefix(old, new)
        tail = _common_prefix(old[len(head) :][::-1], new[len(head) :][::-1])
        tail_start = len(ids) - _count_prefix_tokens(tokens[::-1], tail)
        return (
            ids[: _count_prefix_tokens(tokens, head)],
            new[len(head) : len(new) - len(tail)],
            ids[tail_start:],
        )

    def _encode_split(self, split_texts: Iterable[list[str]]) -> pa.ListArray:
        piece_arrays = [
            pa.array(pieces, pa.binary()) for pieces in chain([[]], split_texts)
        ]
        pieces = pa.concat_arrays(piece_arrays).dictionary_encode()
        order = pc.sort_indices(pieces.dictionary)
        encoded = self._encode_sorted(pieces.dictionary.take(order).to_pylist())
        ids_per_piece = encoded.take(np.argsort(order)).take(pieces.indices)
        text_offsets = np.cumsum([len(piece_array) for piece_array in piece_arrays])
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(text_offsets), ids_per_piece.values
        )

    def _encode_sorted(self, pieces: list[bytes]) -> pa.ListArray:
        ids, offsets, table = [], [0], self._table
        for piece, prefix_length in zip(pieces, _common_prefix_lengths(pieces)):
            if table.entries > AUTOMATON_ENTRIES:
                self._table = table = PrefixTable(self._vocabulary)
                prefix_length = 0
            table.cut_to(prefix_length)
            table.append(piece[prefix_length:])
            ids += table.ids()
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


class Decoder:
    """Per-task decoder that converts Arrow lists of token ids to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        return pa.concat_arrays(
            [
                self._decode_slice(part)
                for part in slice_batch(id_lists, id_lists.value_lengths())
            ]
        )

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        empty_token_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace `ids` with the token ids of `text`. Keeps all rows, even duplicates; empty input stays empty."""
    return documents.withColumn("ids", encode("text", vocabulary, pattern))


def encode(
    text: Column | str, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode text as token ids, without truncation or special tokens. Null or empty text gives an empty array."""

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(vocabulary, pattern)
        for batch in batches:
            for texts in slice_batch(batch, pc.binary_length(batch), ENCODE_BATCH_SIZE):
                yield encoder.encode(Texts(texts).strings())

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each expression that uses the ids.
    return token_ids.asNondeterministic()(text)


def reencode(
    ids: Column | str,
    text: Column | str,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
) -> Column:
    """Compute `encode(text)` after an append or edit, reusing the previous `ids`. Nulls are treated as empty."""

    @arrow_udf("array<int>")
    def revised_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(vocabulary, pattern)
        for previous_ids, texts in batches:
            pairs = pa.StructArray.from_arrays([previous_ids, texts], ["ids", "text"])
            for old_ids, new_texts in (
                part.flatten() for part in slice_batch(pairs, pc.binary_length(texts))
            ):
                yield encoder.reencode(
                    [id_list or [] for id_list in old_ids.to_pylist()],
                    Texts(new_texts).strings(),
                )

    return revised_ids(ids, text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and out-of-vocabulary ids decode to empty bytes."""

    @arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(vocabulary).decode, batches)

    return token_bytes(ids)


def _common_prefix_lengths(pieces: list[bytes]) -> list[int]:
    """Return the length of each piece's common prefix with the previous piece, capped at `COMPARED_BYTES`."""
    prefixes = (
        np.array(pieces, f"S{COMPARED_BYTES}")
        .view(np.uint8)
        .reshape(-1, COMPARED_BYTES)
    )
    is_equal = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    return [0, *np.logical_and.accumulate(is_equal, axis=1).sum(axis=1).tolist()]


def _common_prefix(old: list[str], new: list[str]) -> list[str]:
    return [
        piece for piece, _ in takewhile(lambda pair: pair[0] == pair[1], zip(old, new))
    ]


def _count_prefix_tokens(tokens: list[bytes], pieces: list[str]) -> int:
    """Return the number of leading tokens that cover the given pieces."""
    num_bytes = len("".join(pieces).encode())
    return sum(end <= num_bytes for end in accumulate(map(len, tokens)))
