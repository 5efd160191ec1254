"""Concatenate and cut: pack documents into fixed windows of token ids.

Documents follow each other without gaps in the order in which they are read,
and the stream is cut every ``window`` ids. The first pass encodes each document
once and notes its offset within its partition; prefix sums over the partitions'
totals turn these into global offsets. The second pass cuts each document at the
window borders. Nothing but one total per partition leaves the tasks, and the
encoded documents are stored, so a lost executor repeats only its own share.

Null and empty texts hold the end id alone. Repeated rows and repeated ids are
packed each for itself. Further columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, rows, stored
from fleetlens.llm.tokens import encoder

ENCODED = "doc_id long, part int, before long, doc_tokens long, ids binary"
PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def encode(docs: DataFrame, tokenizer: str, end_id: int, plain: bool = False) -> DataFrame:
    """Each document's ids with the end id, and how many ids its partition holds before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, before, words = TaskContext.get().partitionId(), end_id.to_bytes(4, "little"), 0, encoder(tokenizer, plain)
        out: list[tuple] = []
        size = 0
        for doc_id, text in rows(batches, "doc_id", "text"):
            ids = words.encode(text) + end
            out.append((doc_id, part, before, len(ids) // 4, ids))
            before += len(ids) // 4
            size += len(ids)
            if size > 1 << 24:
                yield _batch(out, ENCODED_ARROW)
                out, size = [], 0
        yield _batch(out, ENCODED_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


ENCODED_ARROW = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
PIECES_ARROW = pa.schema([(c, pa.int64()) for c in ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())])


def _batch(out: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*out, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, plain: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    ``sequence_id`` and ``offset`` name the place, ``start`` counts the document's
    ids before the piece, ``ids`` holds little-endian unsigned 32-bit ids. Every
    sequence but the last is full. With ``plain``, special tokens' strings in a text
    are ordinary text.
    """
    encoded = stored(encode(docs, tokenizer, end_id, plain), new_dir(docs.sparkSession, "packing"))
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition of the input, whatever the partitions hold.
    placed = encoded.join(F.broadcast(base), "part").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for doc_id, at, ids in rows(batches, "doc_id", "at", "ids"):
            tokens, start = len(ids) // 4, 0
            for sequence in count(at // window):
                length = min(tokens, (sequence + 1) * window - at) - start
                out.append((sequence, (at + start) % window, doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)]))
                start += length
                size += 4 * length + 64
                if size > 1 << 24:
                    yield _batch(out, PIECES_ARROW)
                    out, size = [], 0
                if start == tokens:
                    break
        yield _batch(out, PIECES_ARROW)

    return placed.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences as arrays of ids, padded at the end, with the documents they hold."""
    padding = pad_id.to_bytes(4, "little")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            ids = [np.frombuffer(b"".join(p["ids"] for p in r).ljust(4 * window, b"\0") if pad_id == 0 else b"".join(p["ids"] for p in r) + padding * (window - sum(p["length"] for p in r)), "<u4").astype("i4") for r in batch.column("pieces").to_pylist()]
            yield pa.record_batch([batch.column("sequence_id"), pa.array(ids, pa.list_(pa.int32())), batch.column("doc_ids")], names=["sequence_id", "input_ids", "doc_ids"])

    grouped = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids"))).alias("pieces"))
    return grouped.select("sequence_id", "pieces", F.col("pieces.doc_id").alias("doc_ids")).mapInArrow(join, "sequence_id long, input_ids array<int>, doc_ids array<long>")
