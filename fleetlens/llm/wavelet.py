"""Token-id files that can be searched: one wavelet matrix per shard.

A shard holds the token ids of consecutive documents. Its ids are numbered by
falling frequency and stored bit by bit: each bit-plane is reordered by the bits
above it, cut into blocks and compressed. Since frequent ids have small numbers,
the upper planes are nearly empty. With the count of ones before each block, a
reader finds the token at a position, counts a token before a position and finds
its n-th occurrence from a few blocks of each plane.

File layout, integers little-endian: the magic bytes, the compressed planes'
blocks, a compressed index (JSON head, then arrays), the index's two sizes as
64-bit integers, and the magic bytes again.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, open_file, rows, stored, write_file
from fleetlens.llm.tokens import encoder

MAGIC = b"WAVMAT1\n"
BLOCK = 1 << 13  # bytes of a plane that are compressed together
CODEC = "zstd"


def build(ids: np.ndarray, doc_ids: list[int | None], ends: list[int]) -> Iterator[bytes]:
    """The parts of a shard file: ``ids`` of documents that end before the positions ``ends``."""
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    number = np.zeros(len(counts), "u4")
    number[alphabet] = np.arange(len(alphabet))
    codes = number.astype("u2" if len(alphabet) <= 1 << 16 else "u4")[ids]
    bits = max(1, int(len(alphabet) - 1).bit_length()) if len(alphabet) else 0
    yield MAGIC
    at, zeros, places, ones = len(MAGIC), [], [], []
    for level in reversed(range(bits)):
        one = (codes & codes.dtype.type(1 << level)) != 0
        plane = np.packbits(one)
        zero = ~one
        codes = np.concatenate([codes[zero], codes[one]])
        zeros.append(int(np.count_nonzero(zero)))
        blocks = [plane[i : i + BLOCK] for i in range(0, len(plane), BLOCK)]
        ones += [0, *np.cumsum([int(np.bitwise_count(b).sum()) for b in blocks])[:-1].tolist()]
        for block in blocks:
            packed = pa.compress(block.tobytes(), CODEC, asbytes=True)
            places.append(at)
            at += len(packed)
            yield packed
    places.append(at)
    head = json.dumps({"length": len(ids), "bits": bits, "zeros": zeros, "alphabet": len(alphabet), "docs": len(doc_ids), "null": [i for i, d in enumerate(doc_ids) if d is None]}).encode()
    arrays = [np.array([d or 0 for d in doc_ids], "<i8"), np.array(ends, "<i8"), np.array(places, "<i8"), np.array(ones, "<i8"), alphabet]
    index = len(head).to_bytes(8, "little") + head + b"".join(a.tobytes() for a in arrays)
    packed = pa.compress(index, CODEC, asbytes=True)
    yield packed
    yield len(packed).to_bytes(8, "little") + len(index).to_bytes(8, "little") + MAGIC


class Shard:
    """Reads a shard file; only the index and the blocks that a question needs are loaded."""

    def __init__(self, file: pa.NativeFile, cached_blocks: int = 1024):
        self.file, size = file, file.size()
        tail = file.read_at(16 + len(MAGIC), size - 16 - len(MAGIC))
        if tail[16:] != MAGIC:
            raise ValueError("not a shard file, or not complete")
        packed, full = (int.from_bytes(tail[i : i + 8], "little") for i in (0, 8))
        index = pa.decompress(file.read_at(packed, size - 16 - len(MAGIC) - packed), full, CODEC, asbytes=True)
        at = 8 + int.from_bytes(index[:8], "little")
        head = json.loads(index[8:at])
        self.length, self.bits, self.zeros = head["length"], head["bits"], head["zeros"]
        self.per_plane = -(-((self.length + 7) // 8) // BLOCK)
        arrays = []
        for kind, n in (("<i8", head["docs"]), ("<i8", head["docs"]), ("<i8", self.bits * self.per_plane + 1), ("<i8", self.bits * self.per_plane), ("<u4", head["alphabet"])):
            arrays.append(np.frombuffer(index, kind, n, at))
            at += arrays[-1].nbytes
        doc_ids, self.ends, self.places, self.ones, self.alphabet = arrays
        missing = set(head["null"])
        self.doc_ids = [None if i in missing else d for i, d in enumerate(doc_ids.tolist())]
        self._block = lru_cache(cached_blocks)(self._read_block)

    def _read_block(self, level: int, block: int) -> np.ndarray:
        """The bits of one block of a plane."""
        k = level * self.per_plane + block
        size = min(BLOCK, (self.length + 7) // 8 - block * BLOCK)
        packed = self.file.read_at(int(self.places[k + 1] - self.places[k]), int(self.places[k]))
        return np.unpackbits(np.frombuffer(pa.decompress(packed, size, CODEC, asbytes=True), "u1"))

    def _ones(self, level: int, at: int) -> int:
        """Ones in a plane before a position."""
        block, rest = divmod(at, 8 * BLOCK)
        if block == self.per_plane:
            return self.length - self.zeros[level]
        before = int(self.ones[level * self.per_plane + block])
        return before + (int(np.count_nonzero(self._block(level, block)[:rest])) if rest else 0)

    def _find(self, level: int, bit: int, k: int) -> int:
        """The position of the k-th bit of a kind in a plane, from 0."""
        first = level * self.per_plane
        before = self.ones[first : first + self.per_plane]
        if not bit:
            before = np.arange(self.per_plane) * 8 * BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * 8 * BLOCK + int(np.flatnonzero(self._block(level, block) == bit)[k - int(before[block])])

    def _code(self, token: int) -> int | None:
        found = np.flatnonzero(self.alphabet == token)
        return int(found[0]) if len(found) else None

    def _range(self, code: int, end: int) -> tuple[int, int]:
        """Where the code's occurrences before ``end`` lie below the last plane."""
        low, high = 0, end
        for level in range(self.bits):
            a, b = self._ones(level, low), self._ones(level, high)
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if code >> (self.bits - 1 - level) & 1 else (low - a, high - b)
        return low, high

    def token(self, at: int) -> int:
        """The token id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        code = 0
        for level in range(self.bits):
            bit = int(self._block(level, at // (8 * BLOCK))[at % (8 * BLOCK)])
            ones = self._ones(level, at)
            code, at = code << 1 | bit, self.zeros[level] + ones if bit else at - ones
        return int(self.alphabet[code])

    def count(self, token: int, before: int | None = None) -> int:
        """How often a token occurs, in all or before a position."""
        code = self._code(token)
        if code is None:
            return 0
        low, high = self._range(code, self.length if before is None else before)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The position of a token's k-th occurrence, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        code = self._code(token)
        at = self._range(code, self.length)[0] + k
        for level in reversed(range(self.bits)):
            bit = code >> (self.bits - 1 - level) & 1
            at = self._find(level, bit, at - self.zeros[level] if bit else at)
        return at

    def all(self) -> np.ndarray:
        """All token ids, in order."""
        codes = np.zeros(self.length, "u2" if len(self.alphabet) <= 1 << 16 else "u4")
        packed = self.file.read_at(int(self.places[-1] - self.places[0]), int(self.places[0])) if self.bits else b""
        for level in reversed(range(self.bits)):
            plane = []
            for block in range(self.per_plane):
                a, b = (int(p - self.places[0]) for p in self.places[level * self.per_plane + block :][:2])
                plane.append(pa.decompress(packed[a:b], min(BLOCK, (self.length + 7) // 8 - block * BLOCK), CODEC, asbytes=True))
            one = np.unpackbits(np.frombuffer(b"".join(plane), "u1"), count=self.length).view(bool)
            above = np.empty_like(codes)
            above[~one] = codes[: self.zeros[level]]
            above[one] = codes[self.zeros[level] :] | codes.dtype.type(1 << (self.bits - 1 - level))
            codes = above
        return self.alphabet[codes]


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, shard_tokens: int = 1 << 22) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order into shard files.

    Returns one row per file: ``uri``, ``start`` (ids in earlier files), ``tokens``
    and ``docs``. A file ends with the document that fills it, so a task holds one
    file's ids at a time. Each document ends with ``end_id``; null and empty texts
    hold nothing else. Null ids come first, repeated ids follow each other.
    """
    spark = docs.sparkSession
    folder = new_dir(spark, "token-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, words = TaskContext.get().partitionId(), end_id.to_bytes(4, "little"), encoder(tokenizer)
        files, doc_ids, ends, ids = [], [], [], bytearray()

        def close() -> None:
            uri = f"{folder}/files/{part:06d}-{len(files):04d}.wavmat"
            write_file(uri, build(np.frombuffer(bytes(ids), "<u4"), doc_ids, ends))
            files.append({"part": part, "file": len(files), "uri": uri, "tokens": len(ids) // 4, "docs": len(doc_ids)})
            doc_ids.clear(), ends.clear(), ids.clear()

        for doc_id, text in rows(batches, "doc_id", "text"):
            ids += words.encode(text) + end
            doc_ids.append(doc_id)
            ends.append(len(ids) // 4)
            if len(ids) >= 4 * shard_tokens:
                close()
        if doc_ids:
            close()
        if files:
            yield pa.RecordBatch.from_pylist(files, pa.schema([("part", pa.int32()), ("file", pa.int32()), ("uri", pa.string()), ("tokens", pa.int64()), ("docs", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = stored(ordered.mapInArrow(run, "part int, file int, uri string, tokens long, docs long"), f"{folder}/manifest")
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("uri", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"), "tokens", "docs")


def read_documents(files: DataFrame, parallel: int) -> DataFrame:
    """One row per document of the shard files: its place among all ids, its length and checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start in rows(batches, "uri", "start"):
            with open_file(uri) as file:
                shard = Shard(file)
                ids = shard.all().astype("<u4").tobytes()
            starts = [0, *shard.ends[:-1].tolist()]
            yield pa.record_batch([
                pa.array(shard.doc_ids, pa.int64()),
                pa.array([start + s for s in starts], pa.int64()),
                pa.array(shard.ends - np.array(starts), pa.int64()),
                pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, shard.ends.tolist(), strict=True)], pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("uri", "start").repartition(parallel, "uri")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
