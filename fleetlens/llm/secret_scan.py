"""Secret scans over versioned content with a ledger of what has been scanned.

Every version of every file is addressed by the SHA-256 of its content. The
ledger holds which rule version has seen which content and what it found there.
A scan reads only contents that some rule version hasn't seen, and joins what is
known back to all paths and versions, so history and copies cost nothing again.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir
from fleetlens.llm.spans import SPAN, located, matches, ordered


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and what a match must fulfil. Raise the version with any change."""

    kind: str
    pattern: str
    keep: str = ""
    version: int = 1

    def holds(self, span: Column) -> Column:
        return span["text"].rlike(self.keep) if self.keep else F.lit(True)


RULES = (
    Rule("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""", r"""(?s)^[A-Za-z_]+?["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    Rule("access", r"AKIA[A-Z0-9]++", r"^.{20,}$"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)


def with_secrets(df: DataFrame, text: str, name: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add all spans that the rules find in a column of texts, whatever has been scanned before."""
    found = df.withColumns({f"{name}_{r.kind}": matches(F.col(text), r.pattern) for r in rules})
    spans = [F.filter(located(r.kind, F.col(text), F.col(f"{name}_{r.kind}"), r.pattern), r.holds) for r in rules]
    return found.withColumn(name, F.concat(*spans)).drop(*(f"{name}_{r.kind}" for r in rules))


class Ledger:
    """``scans`` (content, rule, version) and ``findings`` (the same with spans) in one folder.

    Both are only added to. Findings are written before the scans that vouch for
    them, so work lost between the two is done again and counts once.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or new_dir(spark, "ledger")

    def read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def scans(self) -> DataFrame:
        return self.read("scans", "blob string, kind string, version int").distinct()

    def findings(self) -> DataFrame:
        return self.read("findings", f"blob string, kind string, version int, spans {SPAN}").dropDuplicates(["blob", "kind", "version"])


def update(contents: DataFrame, ledger: Ledger, rules: Sequence[Rule] = RULES) -> None:
    """Scan each content of ``blob, place, text`` that some rule hasn't seen, from one of its places."""
    once = contents.groupBy("blob").agg(F.min("place").alias("place"))
    seen = ledger.scans().groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
    names = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    todo = once.join(seen, "blob", "left").select("blob", "place", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo")).filter(F.size("todo") > 0)
    texts = contents.join(todo, ["blob", "place"])
    wants = lambda r: F.array_contains("todo", f"{r.kind}:{r.version}")
    found = texts.select("blob", "text", "todo", *(F.when(wants(r), matches(F.col("text"), r.pattern)).alias(r.kind) for r in rules))
    spans = [F.when(F.size(r.kind) > 0, F.filter(located(r.kind, F.col("text"), F.col(r.kind), r.pattern), r.holds)) for r in rules]
    rows = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), s.alias("spans")) for r, s in zip(rules, spans, strict=True)))
    rows = found.select("blob", "todo", F.inline(rows)).filter(F.array_contains("todo", F.concat_ws(":", "kind", "version")))
    pending = f"{new_dir(ledger.spark, 'scanned')}"
    rows.drop("todo").write.parquet(pending)
    done = ledger.spark.read.schema(f"blob string, kind string, version int, spans {SPAN}").parquet(pending)
    done.filter(F.size("spans") > 0).write.mode("append").parquet(f"{ledger.folder}/findings")
    done.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger.folder}/scans")


def scan_history(versions: DataFrame, ledger: Ledger, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path, blob, spans`` for every row of ``path, text``, one for each version of each path.

    A null text is an empty one. Rows with equal content share one scan and all
    have its findings.
    """
    blobs = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    update(blobs.select("blob", F.coalesce(F.col("path").cast("string"), F.lit("")).alias("place"), "text"), ledger, rules)
    current = ledger.spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")
    found = ledger.findings().join(F.broadcast(current), ["kind", "version"])  # one row for each rule
    found = found.groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    known = blobs.select("path", "blob").join(found, "blob", "left")
    return known.select("path", "blob", ordered(F.coalesce("spans", F.array().cast(SPAN)), [r.kind for r in rules]).alias("spans"))
