"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import archive, caps, chosen_path, mixing, packing, personal_data, prefix_trie, quality, secret_scan, sharding, structure_repair, toxicity, wavelet, winnowing
from fleetlens.llm.common import rows
from fleetlens.llm.spans import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, k))).cast("long").alias(f"n_{k}") for k in kinds]


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the searchable token files, and their checksum."""
    files = wavelet.write_shards(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return wavelet.read_documents(files, parallel=int(spark.conf.get("spark.sql.shuffle.partitions")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents in gapless training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: what the rules find, and what learned contexts add."""
    found = personal_data.find(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts(F.col("base"), personal_data.KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, scanned once for each different content."""
    versions = _table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_scan.scan_history(versions, secret_scan.Ledger(spark))
    kinds = ("assign", "access", "hex")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(F.col("path").alias("doc_id"), *_counts(base, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return caps.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.9)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their shingles of four words."""
    return chosen_path.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80).select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words or more of some benchmark item."""
    found = winnowing.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place among 24 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = docs.withColumns({"law": F.lit("key"), "shard": sharding.shard_of(F.col("doc_id"), 24)})
    numbered = sharding.with_slots(placed, "shard", "doc_id", ["text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), sharding.shard_of(F.col("doc_id"), 25).alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives hold of each page after it was written and read back."""
    return archive.page_index(spark, archive.write_pages(_table(spark, folder, "pages")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by its content, its page and both, and how surely it is toxic.

    Accepted are good documents that are not toxic.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model, known = quality.fit(docs, labels), toxicity.learn(docs, labels)
    scored = docs.select("doc_id", quality.judgement(model).alias("is"), toxicity.toxicity(known).alias("toxicity"))
    accepted = (F.col("is.both") >= 0.5) & (F.col("toxicity") < toxicity.TOXIC)
    return scored.select("doc_id", F.col("is.content").alias("content_quality"), F.col("is.page").alias("page_quality"), F.col("is.both").alias("quality"), accepted.alias("accepted"), "toxicity")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document.

    Sources weigh 5, 2 and 1 in turn, and none is used more than twice.
    """
    mixed = mixing.mix(_table(spark, folder, "documents"), lambda names: dict(zip(names, cycle((5, 2, 1)))), share=1.5, most=2.0)
    key = ["source", "at"]
    taken = mixed.pieces.groupBy(*(F.col(c).alias(f"_{c}") for c in key)).agg(F.sum("length").alias("taken"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("at") == F.col("_at")) & (F.col("size") > 0)
    return mixed.documents.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _digests(df: DataFrame, key: str, key_type: str, separator: bytes, value: str) -> DataFrame:
    """``key, sha256`` of each key's joined values; a key's rows must follow each other in one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, out = None, None, []
        for at, text in rows(batches, key, value):
            if total is None or at != now:
                if total is not None:
                    out.append((now, total.hexdigest()))
                if len(out) >= 10_000:
                    yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=[key, "sha256"])
                    out = []
                now, total = at, sha256(text.encode())
            else:
                total.update(separator)
                total.update(text.encode())
        if total is not None:
            out.append((now, total.hexdigest()))
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=[key, "sha256"])

    return df.select(key, value).mapInArrow(run, f"{key} {key_type}, sha256 string")


EMPTY = sha256(b"").hexdigest()


def shared_first_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every start that conversations share: who shares it, where it branches and what storing it once saves."""
    nodes, ends = prefix_trie.trie(turns, conversations)
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").withColumn("ids", F.array_join("ends", ","))
    return nodes.join(_digests(ends, "node", "binary", b",", "ids"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), F.coalesce("sha256", F.lit(EMPTY)).alias("ends_sha256"))


def structure_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's faults, the cheapest edits that mend it, and a checksum of the mended turns."""
    audits = structure_repair.audit(turns, conversations)
    mended = structure_repair.repaired(turns, audits).withColumn("line", F.concat("role", F.lit(":"), "text"))
    return audits.join(_digests(mended, "conv_id", "long", b"\n", "line"), "conv_id", "left").select(*audits.columns, F.coalesce("sha256", F.lit(EMPTY)).alias("repaired_sha256"))
