"""Personal data in texts: rules for well-formed identifiers, and contexts learned from them.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. These
seed a bootstrap over the whole corpus. The two words before an identifier are a
lexical pattern; a pattern that nearly always precedes one kind is trusted, and
other tokens with digits after trusted patterns are taken for that kind too. New
identifiers lend their weight to the patterns around them, for several rounds.
That finds identifiers which no rule knows, such as ``ext. 5512`` after words
that otherwise introduce phone numbers.

All steps are DataFrame operations. Texts are read once; the rounds work on
distinct pairs of pattern and instance, so copied texts count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, stored, text_key
from fleetlens.llm.secret_scan import RULES as SECRETS
from fleetlens.llm.secret_scan import with_secrets
from fleetlens.llm.spans import SPAN, located, masked, matches, ordered

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and starts at the edge of a run keep long runs of letters or digits cheap.
LOCAL = "[A-Za-z0-9._%+-]"
RULES = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Whatever could be an identifier: numbers with spaces between, and tokens with a digit or an at sign.
MENTION = r"(?<!\S)(?:\+[0-9][\x20().0-9-]*[0-9]|[0-9](?:[\x20-]?[0-9])++(?!\S)|[^\s0-9@]*+[0-9@]\S*+)"
MENTIONS = "array<struct<left:string,start:int,end:int,text:string>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _holds(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["text"])


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, base, mentions``: the rules' spans, and whatever could be an identifier with the words before it."""
    some = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("some", F.col("text").rlike("[0-9@]"))
    text = F.when(F.col("some"), F.col("text")).otherwise("")
    some = some.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    patterns = RULES | {"mention": MENTION}
    found = some.select("*", *(matches(F.col("text"), p).alias(k) for k, p in patterns.items()))
    spans = found.select("doc_id", "text_key", "text", *(located(k, F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()))
    base = [F.filter(k, _holds(k)) for k in KINDS]
    # The words before a mention; 200 characters hold two words of any language.
    left = lambda s: F.lower(F.regexp_extract(F.substring("text", F.greatest(s["start"] - 198, F.lit(1)), F.least(s["start"], F.lit(199))), r"(\S+\s+\S+)\s+$", 1))
    mentions = F.transform("mention", lambda s: F.struct(left(s).alias("left"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text")))
    return spans.select("doc_id", "text_key", ordered(F.concat(*base), KINDS).alias("base"), mentions.alias("mentions"))


def _kind(text: Column) -> Column:
    """The kind that the rules see in a mention, else null."""
    kind = F.when(text.rlike(RULES["email"]), "email")
    for k, whole in (("ip", r"^\W*([0-9]+(?:\.[0-9]+){3})\W*$"), ("phone", r"^(\+.*)$"), ("card", r"^([0-9][0-9\x20-]*)\W*$")):
        inner = F.regexp_extract(text, whole, 1)
        kind = kind.when((inner != "") & _valid(k, inner), k)
    return kind


def learn(mentions: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """``text, kind``: mentions that no rule knows but trusted patterns introduce.

    A pattern's confidence in a kind is the weight of that kind among its distinct
    instances, plus one doubtful one; it needs ``support`` instances' weight. An
    instance's weight for a kind is the chance that at least one of its patterns
    is right. Instances that the rules know keep weight 1.
    """
    edges = stored(mentions.filter("left != ''").select("left", "text").distinct().withColumn("kind", _kind(F.col("text"))), new_dir(mentions.sparkSession, "patterns"))
    seeds = edges.filter("kind is not null").select("left", "text", "kind", F.lit(1.0).alias("weight"))
    size = edges.groupBy("left").agg(F.count("*").alias("size")).filter(F.col("size") >= support)
    unknown = edges.filter("kind is null").select("left", "text")
    known, weights = seeds, None
    for _ in range(rounds):
        trust = known.groupBy("left", "kind").agg(F.sum("weight").alias("mass")).join(size, "left")
        trust = trust.filter((F.col("mass") >= support) & (F.col("mass") >= confidence * (F.col("size") + 1))).select("left", "kind", (F.col("mass") / (F.col("size") + 1)).alias("trust"))
        weights = unknown.join(trust, "left").groupBy("text", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("weight"))
        weights = stored(weights, new_dir(mentions.sparkSession, "instances"))
        known = seeds.union(unknown.join(weights, "text").select("left", "text", "kind", "weight"))
    return weights.filter(F.col("weight") >= confidence).groupBy("text").agg(F.max_by("kind", F.struct("weight", "kind")).alias("kind"))


def find(docs: DataFrame, rounds: int = 3, support: int = 8, confidence: float = 0.8) -> DataFrame:
    """``doc_id, text_key, base, spans`` for every row of ``doc_id, text``.

    ``base`` holds what the rules find, ``spans`` that and what the learned
    contexts add outside it. A null text is an empty one and holds nothing.
    ``text_key`` tells rows apart that repeat a ``doc_id``.
    """
    scanned = stored(scan(docs), new_dir(docs.sparkSession, "personal-data"))
    mentions = scanned.select("doc_id", "text_key", F.inline("mentions"))
    learned = learn(mentions, rounds, support, confidence)
    # Without the punctuation around them.
    lead, core = F.length(F.regexp_extract("text", r"^[^\p{L}\p{N}+@]*", 0)), F.regexp_extract("text", r"^[^\p{L}\p{N}+@]*(.*?)[^\p{L}\p{N}]*$", 1)
    new = mentions.join(learned, "text").select("doc_id", "text_key", F.struct("kind", (F.col("start") + lead).alias("start"), (F.col("start") + lead + F.length(core)).alias("end"), core.alias("text")).alias("span"))
    new = new.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set("span").alias("more"))
    free = F.filter(F.coalesce("more", F.array().cast(SPAN)), lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    both = scanned.select("doc_id", "text_key", "base").join(new, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    return both.select("doc_id", "text_key", "base", ordered(F.concat("base", free), KINDS).alias("spans"))


def mask(docs: DataFrame, secrets: bool = False) -> DataFrame:
    """The same rows with every identifier in ``text`` replaced by its kind, such as ``[email]``.

    With ``secrets``, passwords and keys are replaced too. A column ``n_chars``
    follows the new text. Other columns stay as they are, whatever their names.
    """
    found = stored(find(docs).filter(F.size("spans") > 0).select("doc_id", "text_key", "spans").distinct(), new_dir(docs.sparkSession, "spans"))
    whole = docs.select(F.struct("*").alias("row")).select("row", F.col("row.doc_id").cast("long").alias("id"), text_key(F.col("row.text")).alias("key"))
    joined = whole.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    joined = joined.select("row", F.col("row.text").alias("text"), F.coalesce("spans", F.array().cast(SPAN)).alias("spans"))
    kinds = KINDS
    if secrets:
        joined = with_secrets(joined, "text", "secrets").withColumn("spans", F.concat("spans", F.coalesce("secrets", F.array().cast(SPAN))))
        kinds = (*KINDS, *(r.kind for r in SECRETS))
    text = F.when(F.size("spans") > 0, masked(F.col("text"), ordered(F.col("spans"), kinds))).otherwise(F.col("text"))
    joined = joined.withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
