"""Document quality by co-training two classifiers that see different things.

One sees a document's content as frequencies of letter triples, whatever their case
and what stands between them. The other sees what describes the page: its language
and source, its size, and its layout: the length of lines and words, the shares of
capitals, symbols and digits, and how much it repeats itself. Both start from labelled
documents. In each round, either labels the unlabelled documents that it is surest of,
and the other learns from them too. At the end both are calibrated on labelled documents kept aside, and their
evidence is added. A round that makes the two worse there is undone and ends the
exchange.

Both are logistic regressions. They are fitted on the driver to at most ``LABELS``
labelled documents and the few that are added, as short vectors; all documents are
searched for these and all are judged.

A null or empty text has no triples and is judged by its page. A very long text is
read as a whole, in parts. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, stored

TRIPLES = 1024
TRAITS, LEVELS = 10, 32
VIEWS = {"content": TRIPLES, "page": TRAITS * LEVELS}
#: Labelled documents to learn from, drawn at random if there are more.
LABELS = 10_000


#: Letters in lower case, bytes of other scripts as they are, and a space for all else.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def describe(text: str | None, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The content's letter triples as frequencies in 255ths of a square root, and the page's level in each trait."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(TRIPLES)
    for at in range(0, max(len(data) - 2, 0), 1 << 16):
        part = FOLDED[data[at : at + (1 << 16) + 2]].astype(np.uint32)
        triples = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(22), minlength=TRIPLES)
    kinds, n = np.bincount(data, minlength=256), max(len(data), 1)
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    symbols, lines = kinds[33:127].sum() - upper - lower - digits, kinds[10] + 1
    name = lambda x: xxhash.xxh3_64_intdigest((x or "").encode()) % LEVELS
    level = lambda x: min(LEVELS - 1, int(2 * np.log2(x + 1)))
    share = lambda part, whole: int((LEVELS - 1) * min(part / max(whole, 1), 1) ** 0.5)
    said = (text or "").split("\n")
    traits = [
        name(lang), name(source), level(n), level(n / lines), level(n / (kinds[32] + lines)), share(upper, upper + lower), share(symbols, n),
        share(digits, n), share(len(said) - len(set(said)), len(said)), share(np.count_nonzero(counts), min(n, TRIPLES)),
    ]
    return np.rint(255 * np.sqrt(counts / max(counts.sum(), 1))).astype(np.uint8), np.array(traits, np.uint8)


def _vectors(view: str, stored_bytes: list[bytes]) -> np.ndarray:
    """Rows of numbers that the models weigh."""
    raw = np.frombuffer(b"".join(stored_bytes), np.uint8).reshape(len(stored_bytes), -1)
    if view == "content":
        return raw / np.float32(64)
    out = np.zeros((len(raw), TRAITS, LEVELS), np.float32)
    np.put_along_axis(out, raw[:, :, None].astype(np.int64), 1, axis=2)
    return out.reshape(len(raw), -1)


@dataclass(frozen=True)
class Model:
    """Each view's weights with a last one for all documents, and the line that turns its score into log odds.

    The empty model knows nothing.
    """

    weights: dict[str, np.ndarray] = field(default_factory=lambda: {v: np.zeros(n + 1) for v, n in VIEWS.items()})
    lines: dict[str, tuple[float, float]] = field(default_factory=lambda: dict.fromkeys(VIEWS, (0.0, 0.0)))
    prior: float = 0.0

    def odds(self, view: str, vectors: np.ndarray) -> np.ndarray:
        slope, shift = self.lines[view]
        return slope * (vectors @ self.weights[view][:-1] + self.weights[view][-1]) + shift


@dataclass(frozen=True)
class Examples:
    """Labelled documents: for either view its vectors, the labels and how much each counts."""

    vectors: dict[str, np.ndarray]
    label: dict[str, np.ndarray]
    weight: dict[str, np.ndarray]

    def taught(self, view: str, vectors: np.ndarray, label: np.ndarray, weight: float) -> Examples:
        """The same with more examples for one view."""
        more = lambda old, new: {v: np.concatenate([x, new]) if v == view else x for v, x in old.items()}
        return Examples(more(self.vectors, vectors), more(self.label, label), more(self.weight, np.full(len(label), weight)))


def _regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray, shrink: float) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one stands for all documents."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    pull = np.append(np.full(x.shape[1] - 1, shrink), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - pull * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(pull), slope)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-3:
            break
    return w


def _fitted(train: Examples, held: Examples) -> tuple[Model, float]:
    """A model with its lines fitted on documents kept aside, and its mean surprise at their labels."""
    weights = {v: _regression(train.vectors[v], train.label[v], train.weight[v], 0.3) for v in VIEWS}
    label = held.label["content"]
    prior = float(np.log((label.sum() + 1) / ((1 - label).sum() + 1)))
    raw = Model(weights, dict.fromkeys(VIEWS, (1.0, 0.0)), prior)
    if not len(label):
        return raw, np.inf
    lines = {v: _regression(raw.odds(v, held.vectors[v])[:, None], label, held.weight[v], 1e-2) for v in VIEWS}
    model = Model(weights, {v: (float(a), float(b)) for v, (a, b) in lines.items()}, prior)
    odds = sum(model.odds(v, held.vectors[v]) for v in VIEWS) - prior
    return model, float(np.mean(np.logaddexp(0, np.where(label == 1, -odds, odds))))


def _surest(unknown: DataFrame, model: Model, view: str, other: str, good: bool, most: int, sure: float) -> np.ndarray:
    """What the ``other`` view sees of the documents that this one is surest of, at most so many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.odds(view, _vectors(view, batch.column(view).to_pylist())) if batch.num_rows else np.zeros(0)
            odds = odds if good else -odds
            found = pa.array(odds > sure)
            yield pa.record_batch([pa.array(odds).filter(found), batch.column(other).filter(found)], names=["odds", other])

    found = unknown.select(*VIEWS).mapInArrow(run, f"odds double, {other} binary").orderBy(F.desc("odds"), other).limit(most).collect()
    return _vectors(other, [bytes(r[other]) for r in found]) if found else np.zeros((0, VIEWS[other]), np.float32)


def agreed(labels: DataFrame, label: str, most: int = LABELS) -> DataFrame:
    """``doc_id, label``: 0 or 1 for up to ``most`` documents whose labels don't contradict each other."""
    found = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most"))
    drawn = found.filter("label = most and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return stored(drawn.select("doc_id", "label"), new_dir(labels.sparkSession, "labels"))


def _examples(known: DataFrame) -> Examples:
    rows = known.select("label", *VIEWS).toArrow()
    label = np.array(rows.column("label").to_pylist(), float)
    vectors = {v: _vectors(v, rows.column(v).to_pylist()) if len(label) else np.zeros((0, n), np.float32) for v, n in VIEWS.items()}
    return Examples(vectors, dict.fromkeys(VIEWS, label), dict.fromkeys(VIEWS, np.ones(len(label))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = 2, sure: float = 3.0, share: float = 0.1, trust: float = 0.5) -> Model:
    """Learn from the ``labels(doc_id, label)``, 1 for good and 0 for bad, and from all other documents.

    In a round each view passes on the documents that it is surest of, from log odds
    of ``sure`` on. They are at most ``share`` times as many as given labels of their
    kind, and count ``trust`` times as much. A document with contradictory labels
    counts as unlabelled. Without labels of both kinds the model knows nothing and
    gives every document one half.
    """
    given = agreed(labels, label)
    if given.select("label").distinct().count() < 2:
        return Model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [describe(*row) for row in zip(*(part.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True)]
                yield pa.record_batch([part.column("doc_id"), part.column("label"), *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1))], names=["doc_id", "label", *VIEWS])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    seen = texts.join(F.broadcast(given), "doc_id", "left").mapInArrow(run, "doc_id long, label int, content binary, page binary")
    seen = stored(seen, new_dir(docs.sparkSession, "quality"))
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4)) == 0
    known, unknown = seen.filter("label is not null"), seen.filter("label is null")
    train, held = _examples(known.filter(~aside)), _examples(known.filter(aside))
    if len(set(train.label["content"])) < 2:
        return Model()
    model, surprise = _fitted(train, held)
    for _ in range(rounds):
        more = train
        for view, other in (("content", "page"), ("page", "content")):
            for good in (0, 1):
                most = int(share * (train.label[view] == good).sum()) + 1
                vectors = _surest(unknown, model, view, other, bool(good), most, sure)
                more = more.taught(other, vectors, np.full(len(vectors), float(good)), trust)
        then_model, then = _fitted(more, held)
        if then >= surprise:
            break
        train, model, surprise = more, then_model, then
    return model


def judgement(model: Model) -> Column:
    """How likely a document with ``text, lang, source`` is good: by ``content``, by ``page`` and by ``both``."""

    @F.pandas_udf("content double, page double, both double")
    def judge(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        found = [describe(*row) for row in zip(text, lang, source, strict=True)]
        odds = {v: model.odds(v, _vectors(v, [f[i].tobytes() for f in found])) if found else np.zeros(0) for i, v in enumerate(VIEWS)}
        odds["both"] = odds["content"] + odds["page"] - model.prior
        return pd.DataFrame({k: 1 / (1 + np.exp(-np.clip(o, -30, 30))) for k, o in odds.items()})

    return judge("text", F.col("lang").cast("string"), F.col("source").cast("string"))
