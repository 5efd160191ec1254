"""Find benchmark passages in documents by winnowed fingerprints.

A text's k-grams are hashed, and of every ``window - k + 1`` neighbouring hashes
the least is kept. Two texts that share ``window`` words in a row therefore keep
a common hash within them: no shared span of that length is missed. Where a
document's hash is among the benchmark's, the windows around it are compared
word by word, and each window that occurs in an item marks its words. Items
shorter than a window are looked up whole.

The benchmark is indexed in files of bounded size. Every document is held
against one file after the other, so the benchmark may have any size.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, open_file, rows, text_key, write_file

#: Letters, digits and everything beyond ASCII are parts of words; A-Z count as a-z.
WORDS = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
NONE = np.uint64(2**64 - 1)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()


def hashes(ids: np.ndarray, k: int) -> np.ndarray:
    """A hash for every k-gram of word numbers; those with an unknown word (0) get the largest value."""
    n = len(ids) - k + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    wide = ids.astype(np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + wide[i : i + n]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    unknown = np.concatenate([[0], np.cumsum(ids == 0)])
    out[unknown[k:] > unknown[:-k]] = NONE
    return out


def fingerprints(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash of every ``span`` neighbours."""
    n = len(grams) - span + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + n], out=least)
    kept = np.zeros(len(grams), bool)
    for i in range(span):
        kept[i : i + n] |= grams[i : i + n] == least
    return np.flatnonzero(kept & (grams != NONE))


class Index:
    """Some benchmark items: their words' numbers, fingerprints and windows."""

    def __init__(self, window: int, k: int):
        self.window, self.k, self.size = window, k, 0
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[bytes, set[str | None]] = defaultdict(set)
        self.prints: set[int] = set()
        self.short: dict[int, set[int]] = defaultdict(set)

    def add(self, item: str | None, text: str | None) -> None:
        ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.uint32)
        if not len(ids):
            return
        length = min(len(ids), self.window)
        for at in range(len(ids) - length + 1):
            self.windows[ids[at : at + length].tobytes()].add(item)
        if length == self.window:
            grams = hashes(ids, self.k)
            self.prints.update(grams[fingerprints(grams, self.window - self.k + 1)].tolist())
        else:
            self.short[length].update(hashes(ids, length).tolist())
        self.size += len(ids)

    def ready(self) -> Index:
        """Sort the hashes for look-up."""
        self.sorted = {self.window: np.array(sorted(self.prints), np.uint64)} | {n: np.array(sorted(h), np.uint64) for n, h in self.short.items()}
        return self

    def find(self, found: list[bytes], hit: np.ndarray) -> set[str | None]:
        """Mark the words of each occurring window in ``hit`` and return the items that have them."""
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in found), np.uint32, len(found))
        items: set[str | None] = set()
        for length, known in self.sorted.items():
            if length > len(ids) or not len(known):
                continue
            around = length - self.k if length == self.window else 0
            grams = hashes(ids, length - around)
            at = fingerprints(grams, around + 1)
            at = at[known[np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)] == grams[at]]
            starts = np.unique(np.concatenate([at - i for i in range(around + 1)]))
            for start in starts[(starts >= 0) & (starts <= len(ids) - length)].tolist():
                of = self.windows.get(ids[start : start + length].tobytes())
                if of:
                    hit[start : start + length] = True
                    items |= of
        return items


def index_files(benchmark: DataFrame, window: int, k: int, file_words: int) -> list[str]:
    """Write the benchmark's items into index files of about ``file_words`` words; returns their places."""
    folder = new_dir(benchmark.sparkSession, "benchmark-index")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        index, uris = Index(window, k), []

        def close() -> None:
            uris.append(f"{folder}/{TaskContext.get().partitionId():06d}-{len(uris):04d}.pickle")
            write_file(uris[-1], [pickle.dumps(index.ready())])

        for item, text in rows(batches, "item", "text"):
            index.add(item, text)
            if index.size >= file_words:
                close()
                index = Index(window, k)
        if index.size:
            close()
        yield pa.record_batch([pa.array(uris, pa.string())], names=["uri"])

    parts = 1 + chars // (6 * file_words)
    return sorted(r.uri for r in items.repartition(parts).mapInArrow(run, "uri string").collect())


@lru_cache(maxsize=1)
def _load(uri: str) -> Index:
    with open_file(uri) as file:
        return pickle.loads(file.read())


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5, file_words: int = 1_000_000) -> DataFrame:
    """For each document its words, the spans of words that benchmark items share, and those items.

    One row per row of ``docs``; ``text_key`` tells rows apart that repeat a ``doc_id``. A null or empty text has no words, and an item
    without words matches nothing. ``spans`` counts words from 0, end exclusive;
    ``item_ids`` is sorted as strings and leaves out missing ids.
    """
    files = index_files(benchmark, window, k, file_words)
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("item_ids", pa.list_(pa.string()))])

    def search(part: Iterable[tuple]) -> pa.RecordBatch:
        texts = [(d, key, found := words(t), np.zeros(len(found), bool), set()) for d, key, t in part]
        for uri in files:
            index = _load(uri)
            for _, _, found, hit, items in texts:
                items |= index.find(found, hit)
        return pa.RecordBatch.from_pylist([{"doc_id": d, "text_key": key, "n_words": len(f), "n_hit": int(h.sum()), "spans": _spans(h), "item_ids": sorted(i - {None})} for d, key, f, h, i in texts], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for doc_id, key, text in rows(batches, "doc_id", "text_key", "text"):
            part.append((doc_id, key, text))
            size += len(text or "")
            if size > 4 << 20:
                yield search(part)
                part, size = [], 0
        yield search(part)

    return docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text").mapInArrow(run, "doc_id long, text_key long, n_words long, n_hit long, spans array<struct<start:int,end:int>>, item_ids array<string>")
