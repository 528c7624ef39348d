"""Byte-level BPE: whole texts to token ids and back.

Each text is split by the vocabulary's pattern, and each piece's bytes are
merged by rank.  Pieces that were not met before are merged together: those of
one length form a numpy matrix, in which every row merges its leftmost pair of
lowest rank and so loses one column, until no row has a pair left.  Ids are
kept as little-endian unsigned 32-bit numbers in one binary value per text, the
form in which training jobs map them into memory.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from itertools import chain
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.words import blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.iinfo(np.int32).max
# Pieces of more bytes than this are merged one by one.
MATRIX_BYTES = 64
MATRIX_ROWS = 1 << 14
# Characters of words, and token ids, remembered between texts; beyond either, the memory starts afresh.
REMEMBERED_CHARS = 1_000_000
REMEMBERED_IDS = 1_000_000
# A space between two white-space characters, or after one at the end, can be
# inside a piece; every other space begins one.
_INNER_SPACE = re.compile(r"\s (?!\S)")


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file: a token in base64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Merged id of each pair of neighbouring ids, found by open addressing in two flat arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = max(4, int(len(keys) * 4).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        self._probes = 0
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            taken, first = np.unique(slots[free], return_index=True)
            rows = np.flatnonzero(free)[first]
            self._keys[taken], self._merged[taken] = keys[rows], merged[rows]
            left = np.ones(len(keys), bool)
            left[rows] = False
            keys, merged, slots = keys[left], merged[left], self._next(slots[left])
            self._probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank; NO_MERGE where it has none."""
        keys = left.astype(np.int64).ravel() << 32 | right.astype(np.int64).ravel()
        slots = self._slots(keys)
        found = np.where(self._keys[slots] == keys, self._merged[slots], NO_MERGE)
        open_ = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] != -1))
        slots = slots[open_]
        for _ in range(self._probes - 1):
            if not len(open_):
                break
            slots = self._next(slots)
            hit = self._keys[slots] == keys[open_]
            found[open_[hit]] = self._merged[slots[hit]]
            going = ~hit & (self._keys[slots] != -1)
            open_, slots = open_[going], slots[going]
        return found.reshape(left.shape)


class Encoder:
    """Encodes texts by one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._split = regex.compile(pattern).findall
        self._pairs = PairTable(ranks)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self._words, self._pieces = _Numbers(), _Numbers()
        self._word_ids, self._piece_ids = _Spans(), _Spans()

    def _learn(self) -> None:
        """Ids of the words and pieces that were numbered since the last call."""
        words = self._words.new()
        split = [self._split(word[1:] if word[:1] == " " else " " + word) for word in words]
        at = np.fromiter(map(self._pieces.__getitem__, chain.from_iterable(split)), np.int64)
        merged = self._merge([piece.encode() for piece in self._pieces.new()])
        self._piece_ids.extend(np.concatenate([np.zeros(0, np.int32), *merged]), np.array([len(m) for m in merged], np.int64))
        pieces = np.r_[0, np.cumsum([len(p) for p in split], dtype=np.int64)]
        ids = np.r_[0, np.cumsum(self._piece_ids.lengths(at))]
        self._word_ids.extend(self._piece_ids.gather(at), np.diff(ids[pieces]))

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        done: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, piece in enumerate(pieces):
            by_length[len(piece)].append(i)
        for length, rows in by_length.items():
            if length > MATRIX_BYTES:
                for i in rows:
                    done[i] = self._merge_long(self._byte_ids[np.frombuffer(pieces[i], np.uint8)])
                continue
            for first in range(0, len(rows), MATRIX_ROWS):
                part = np.array(rows[first : first + MATRIX_ROWS])
                held = np.frombuffer(b"".join(pieces[i] for i in part.tolist()), np.uint8)
                self._merge_matrix(self._byte_ids[held].reshape(-1, length), part, done)
        return done

    def _merge_matrix(self, ids: np.ndarray, rows: np.ndarray, done: list[np.ndarray]) -> None:
        """One merge in every row and round; a row without a mergeable pair leaves the matrix."""
        while len(rows):
            if ids.shape[1] > 1:
                ranks = self._pairs(ids[:, :-1], ids[:, 1:])
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                going = best != NO_MERGE
            else:
                going = np.zeros(len(rows), bool)
            for i, final in zip(rows[~going].tolist(), ids[~going]):
                done[i] = final
            if not going.any():
                return
            ids, rows, at, best = ids[going], rows[going], at[going], best[going]
            ids[np.arange(len(rows)), at] = best
            stays = np.ones(ids.shape, bool)
            stays[np.arange(len(rows)), at + 1] = False
            ids = ids[stays].reshape(len(rows), -1)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One row; a round merges every occurrence of its lowest pair, unless that would make a still lower one."""
        while len(ids) > 1:
            ranks = self._pairs(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_MERGE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            merged = ids.copy()
            merged[at] = best
            after = at[at + 2 < len(ids)]
            lower = self._pairs(merged[after], ids[after + 2]).min(initial=NO_MERGE) < best
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            joined = merged[stays]
            lower |= len(joined) > 1 and self._pairs(joined[:-1], joined[1:]).min() < best
            if lower:
                joined = np.r_[ids[: at[0]], best, ids[at[0] + 2 :]].astype(np.int32)
            ids = joined
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers.

        A word is remembered without the space before it; one that has no
        space before it is remembered behind an extra one.
        """
        if self._words.chars > REMEMBERED_CHARS or len(self._word_ids.values) > REMEMBERED_IDS:
            self._forget()
        numbers = []
        for text in texts:
            words = (" " + text).split(" ")[1:] if not _INNER_SPACE.search(text) else [text]
            words[0] = " " + words[0]
            numbers.append(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
        self._learn()
        return [self._word_ids.gather(at).astype("<u4").tobytes() for at in numbers]


class Decoder:
    """Turns ids back into bytes; it needs the tokens alone, not the merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = _Spans(np.uint8)
        self._tokens.extend(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return self._tokens.gather(np.frombuffer(ids, "<u4")).tobytes()


class _Numbers(dict[str, int]):
    """Numbers strings in the order in which they are first looked up."""

    def __init__(self) -> None:
        self._fresh: list[str] = []
        self.chars = 0

    def __missing__(self, key: str) -> int:
        self._fresh.append(key)
        self.chars += len(key)
        self[key] = number = len(self)
        return number

    def new(self) -> list[str]:
        """The strings numbered since the last call."""
        fresh, self._fresh = self._fresh, []
        return fresh


class _Spans:
    """Numbered spans of values in one flat array."""

    def __init__(self, dtype: type = np.int32) -> None:
        self.values = np.zeros(0, dtype)
        self._edges = np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        if len(lengths):
            self.values = np.concatenate([self.values, values])
            self._edges = np.r_[self._edges, self._edges[-1] + np.cumsum(lengths)]

    def lengths(self, spans: np.ndarray) -> np.ndarray:
        return self._edges[spans + 1] - self._edges[spans]

    def gather(self, spans: np.ndarray) -> np.ndarray:
        """The values of the given spans, one after the other."""
        lengths = self.lengths(spans)
        ends = np.cumsum(lengths)
        if not len(ends):
            return self.values[:0]
        return self.values[np.arange(ends[-1]) + np.repeat(self._edges[spans] - ends + lengths, lengths)]


def token_functions(lines: list[str], pattern: str = SPLIT_PATTERN) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode text to ids and decode ids to bytes, by the lines of a rank file.

    A null text encodes as the empty one, to no ids, and null ids decode to no
    bytes.  Special tokens are never made: their names in a text are text.
    """

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(lines), pattern)
        for column in texts:
            ids: list[bytes] = []
            for block in blocks([pa.record_batch([column], ["text"])], "text"):
                ids += encoder.encode(pc.fill_null(block.column(0), "").to_pylist())
            yield pa.array(ids, pa.binary())

    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(read_ranks(lines))
        for column in ids:
            yield pa.array([decoder.decode(value or b"") for value in column.to_pylist()], pa.binary())

    return F.arrow_udf(encode, T.BinaryType()), F.arrow_udf(decode, T.BinaryType())


def round_trip(docs: DataFrame, lines: list[str], pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text's ``ids`` and the bytes that they ``decoded`` to, beside the document's id.

    As ``token_functions``, but one Python process for each task does both, and
    rows come back in small batches, so that memory stays low beside long texts.
    """

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(lines)
        encoder, decoder = Encoder(ranks, pattern), Decoder(ranks)
        for block in blocks(batches, "text"):
            ids = encoder.encode(pc.fill_null(block.column("text"), "").to_pylist())
            decoded = [decoder.decode(value) for value in ids]
            yield pa.record_batch([block.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode_and_decode, "id long, ids binary, decoded binary").withColumnRenamed("id", id_column)
