"""Toxic documents, by the words that give them away.

A few words make a document toxic whatever the rest of it is like, so frequencies
over the whole text hide them. Here labelled documents tell which words occur
almost only in toxic ones. At most as many labels are used as ``quality.LABELS``
says, so neither texts nor vocabularies of all documents are shuffled.

Null and empty texts have no words and aren't toxic. Whole texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.quality import agreed

#: Words that the model may hold, the surest first.
WORDS = 5000
#: From here on a document counts as toxic: one word that is nearly always right, or two that mostly are.
TOXIC = 0.7


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+")


def _least_share(z: float = 2.5) -> Column:
    """The lower end of Wilson's interval for the share of ``toxic`` among ``n``."""
    share, n = F.col("toxic") / F.col("n"), F.col("n")
    return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict[str, float]:
    """Words that occur mostly in toxic documents, and the share of toxic ones that is sure at least.

    ``labels(doc_id, label)`` has 1 for toxic and 0 for other documents. A document
    with contradictory labels counts as unlabelled, and copies of a text count once.
    Without toxic examples no word is known.
    """
    given = F.broadcast(agreed(labels, label))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(given, "doc_id")
    words = texts.select("label", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).filter("word != ''")
    once = words.groupBy("word", "text_key").agg(F.avg("label").alias("label"))
    sure = once.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).select("word", _least_share().alias("share"))
    return {r.word: r.share for r in sure.filter("share >= 0.5").orderBy(F.desc("share"), "word").limit(WORDS).collect()}


def toxicity(known: dict[str, float]) -> Column:
    """How likely a document with ``text`` is toxic: the chance that one of its telling words is right, 0 without any."""
    if not known:
        return F.lit(0.0)
    shares = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    telling = F.array_distinct(F.filter(_words(F.col("text")), lambda w: w.isin(list(known))))
    return 1 - F.aggregate(telling, F.lit(1.0), lambda innocent, w: innocent * (1 - shares[w]))
