"""Archive web pages, storing each repeated payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import warc
from fleetlens.llm.common import new_dir, stored

URN = "urn:page:"


def as_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """One record per row of ``page_id, url, html``: a response, or a revisit of an equal payload.

    Among equal payloads of at least ``least_bytes`` bytes that with the smallest
    id is the response; smaller payloads are always responses. A null page has an
    empty payload. If the smallest id itself is repeated, all its rows are
    responses. Only digests are grouped; payloads travel once, to meet the
    digests that occur again. Those are stored, so that Spark can split a page that
    is repeated very often.
    """
    payload = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    payload = payload.withColumn("digest", F.sha2("payload", 256))
    first = (
        payload.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    first = stored(first, new_dir(pages.sparkSession, "repeated-pages"))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return payload.join(first, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit(f"<{URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(again, F.concat(F.lit(f"<{URN}"), "first", F.lit(">"))).alias("refers_to"),
        "payload",
    )


def write_pages(pages: DataFrame) -> str:
    """Write pages to a new folder of archives and return its path."""
    spark = pages.sparkSession
    warc.register(spark)
    folder = new_dir(spark, "warc")
    as_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def page_index(spark, folder: str) -> DataFrame:
    """What the archives say of each page: its full payload's size and digest, and what it repeats."""
    warc.register(spark)
    found = spark.read.format("warc").load(folder)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<{URN}(.*)>$', 1) as bigint)")
    whole = F.col("payload").isNotNull()
    return found.select(
        page("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
