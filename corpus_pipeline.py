"""From raw documents to training sequences: drop, deduplicate, decontaminate, mask and pack.

Each stage takes all documents that the one before it kept. Every stage's result
is stored before the next one starts, so a run can go on from any of them. All
stages but the last return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import chosen_path, packing, personal_data, quality, toxicity, winnowing
from fleetlens.llm.common import new_dir, stored, text_key


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join documents with ``found(doc_id, text_key)``: ids may be null, or repeated with other texts."""
    found = found.select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (text_key(F.col("row.text")) == F.col("text_key"))
    return rows.join(found, same, how).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifiers reject, and toxic ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model, known = quality.fit(docs, labels), toxicity.learn(docs, labels)
    return docs.filter(toxicity.toxicity(known) < toxicity.TOXIC).filter(quality.judgement(model)["both"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of each exact repeat."""
    rows = chosen_path.near_duplicates(docs).groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = stored(rows, new_dir(spark, "groups"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = stored(rows.filter("group is not null").groupBy("group").agg(F.min(place).alias("first")), new_dir(spark, "first-of-group"))
    stays = F.col("first").isNull() | place.eqNullSafe(F.col("first"))
    rows = rows.join(first, "group", "left").withColumn("stays", stays)
    once = _matched(docs, rows.filter("not stays or n > 1"), "left_anti")
    repeated = _matched(docs, rows.filter("stays and n > 1"), "left_semi").select(F.struct("*").alias("row"))
    repeated = repeated.select("row", "row.doc_id", text_key(F.col("row.text")).alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    return once.union(repeated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    found = winnowing.contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _matched(docs, found.filter("n_hit > 0"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    return personal_data.mask(docs, secrets=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in gapless sequences of 2048, one row per piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer, end_id=1, window=2048)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    folder = new_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"{folder}/{name}")
    return docs
