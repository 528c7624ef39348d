"""Token ids of a corpus as flat files that a training job maps into memory.

The documents stand in ascending order of their ids, split into shards of
consecutive ids.  A shard has three files without headers: ``ids`` (unsigned
16-bit numbers, or 32-bit ones for larger vocabularies), ``offsets`` (64-bit
numbers: where each document begins in the shard, and the shard's end) and
``docs`` (the 64-bit document ids).  The ``manifest`` table names them and gives
each shard's base, the number of ids in all shards before it; base and offset
together are a document's place in the whole corpus.  It is written last, so a
folder without it is not complete.
"""

from __future__ import annotations

import re
import sys
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.byte_pairs import SPLIT_PATTERN
from courtline.llm.words import blocks

MANIFEST = "shard long, name string, width long, docs long, ids long, base long"
NO_ID = np.iinfo(np.int64).min
# Ids of pieces with this many characters are remembered between texts.
REMEMBERED_CHARS = 4_000_000
READ_IDS = 1 << 20


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceIds(dict[str, bytes]):
    """Ids of the pieces that the split pattern makes, as flat bytes; the library merges each when it is first looked up."""

    def __init__(self, tokenizer_json: str, width: int) -> None:
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        self._letters = _byte_letters()
        self._type = "H" if width == 2 else "I"
        self._held = 0

    def __missing__(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        spelled = piece.replace(" ", self._letters[32]) if plain else piece.encode().decode("latin-1").translate(self._letters)
        ids = array(self._type, [token.id for token in self._tokenize(spelled)])
        if sys.byteorder == "big":
            ids.byteswap()
        self[piece] = found = ids.tobytes()
        self._held += len(piece)
        return found

    def encode(self, text: str) -> bytes:
        if self._held > REMEMBERED_CHARS:
            self.clear()
            self._held = 0
        return b"".join(map(self.__getitem__, self._split(text)))


def _location(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _numbers(path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the folder is mounted, read elsewhere."""
    files, name = _location(path)
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with files.open_input_file(name) as source:
        return np.frombuffer(source.read(), dtype)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, shards: int | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, close it with ``end_id`` and write the files to ``folder``; returns the manifest.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers
    library.  Names of special tokens inside a text are text.  A null text is
    empty, so it holds the end id alone.  Rows that share an id are ordered by
    their ids as bytes, and null ids come first; an empty table gives an empty manifest.  Other
    columns are ignored.  ``folder`` must be one that all executors share.
    """
    spark = docs.sparkSession
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.col(text_column).alias("text"))
    bounds = np.array(docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 1 / (4 * count)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIds(tokenizer_json, width)
        end = end_id.to_bytes(width, "little")
        for block in blocks(batches, "text"):
            ids = [pieces.encode(text) + end for text in pc.fill_null(block.column("text"), "").to_pylist()]
            shard = np.searchsorted(bounds, block.column("doc_id").to_numpy(zero_copy_only=False), side="right").astype(np.int32)
            yield pa.record_batch([block.column("doc_id"), pa.array(shard), pa.array(ids, pa.binary())], ["doc_id", "shard", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _location(folder)
        files.create_dir(root, recursive=True)
        current, streams, name, docs_, at = None, [], "", 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            if current is not None:
                for stream in streams:
                    stream.close()
                yield pa.RecordBatch.from_pylist([{"shard": current, "name": name, "docs": docs_, "ids": at // width}])

        for batch in batches:
            held = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(held)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                if first == last:
                    continue
                if held[first] != current:
                    yield from finished()
                    # A repeated task writes files of its own; the manifest names those of the one that succeeded.
                    current, name, docs_, at = int(held[first]), f"{held[first]:06d}-{uuid.uuid4().hex[:12]}", 0, 0
                    streams = [files.open_output_stream(f"{root}/{kind}-{name}.bin") for kind in ("ids", "offsets", "docs")]
                    streams[1].write(np.zeros(1, "<i8").tobytes())
                part = batch.slice(first, last - first)
                values = part.column("ids").to_pylist()
                ends = at + np.cumsum([len(v) for v in values])
                streams[0].write(b"".join(values))
                streams[1].write((ends // width).astype("<i8").tobytes())
                streams[2].write(part.column("doc_id").to_numpy().astype("<i8").tobytes())
                docs_, at = docs_ + len(values), int(ends[-1])
        yield from finished()

    encoded = docs.mapInArrow(encode, "doc_id long, shard int, ids binary")
    placed = encoded.repartitionById(count, "shard").sortWithinPartitions("shard", "doc_id", "ids")
    written = sorted(placed.mapInArrow(write, "shard long, name string, docs long, ids long").collect())
    bases = accumulate((row["ids"] for row in written), initial=0)
    rows = [(row["shard"], row["name"], width, row["docs"], row["ids"], base) for row, base in zip(written, bases)]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: id, ``start`` (the ids of all documents before it) and ids as unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids = _numbers(f"{folder}/ids-{shard['name']}.bin", f"<u{shard['width']}")
            offsets = _numbers(f"{folder}/offsets-{shard['name']}.bin", "<i8")
            docs = _numbers(f"{folder}/docs-{shard['name']}.bin", "<i8")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, side="right")) - 1)
                held = ids[offsets[first] : offsets[last]].astype("<u4").tobytes()
                at = ((offsets[first : last + 1] - offsets[first]) * 4).tolist()
                own = np.array(docs[first:last])
                yield pa.record_batch(
                    [
                        pa.array(own, mask=own == NO_ID),
                        pa.array(offsets[first:last] + shard["base"]),
                        pa.array([held[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )
                first = last

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")
