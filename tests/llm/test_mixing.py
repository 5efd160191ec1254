"""Mixtures of sources, checked by their laws over small texts made up for the tests."""

import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixing

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Sources of very different sizes, one of them null, with repeated rows, empty texts and a long one."""
    words = lambda i, n: " " + "  ".join(f"w{i}.{k}" for k in range(n)) + "\n"
    rows = [(i, words(i, i % 37), "big" if i % 3 else f"s{i % 5}", "x") for i in range(400)]
    rows += [(1000, words(1000, 9000), None, "x"), (1001, None, "empty", "x"), (None, words(1, 5), None, "x"), (7, words(7, 7), "big", "x"), (7, words(7, 7), "big", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_targets_are_shared_by_weight_up_to_a_limit():
    sizes = {"a": 10, "b": 1000, "c": 1000, "z": 0}
    got = mixing.targets(sizes, {"a": 5, "b": 2, "c": 1, "z": 1}, 1500, 2.0)
    assert got == {"a": 20, "b": pytest.approx(1480 * 2 / 3), "c": pytest.approx(1480 / 3), "z": 0}


def test_shards_share_out_all_blocks():
    quotas, seen = np.array([5, 0, 1000, 17]), np.zeros(4, int)
    for shard in range(7):
        mine, before = mixing.shard_share(quotas, shard, 7, 3)
        assert (before == seen).all() and abs(mine.sum() - 1022 / 7) <= 1
        seen += mine
    assert (seen == quotas).all()


def test_each_source_gives_its_target_and_no_word_is_used_too_often(docs):
    mixed = mixing.mix(docs, lambda names: dict(zip(names, cycle((5, 2, 1)))), share=1.5, most=2.0, shards=6, block=50, parts=4)
    pieces = mixed.pieces.collect()
    taken, target = Counter(), {r.source: r.target for r in mixed.documents.collect()}
    used = Counter()
    for r in pieces:
        taken[r.source] += r.length
        used.update((r.source, r.at + r.start + k) for k in range(r.length))
    assert mixed.documents.count() == docs.count() and max(used.values()) == 2
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert {r.shard for r in pieces} == set(range(6))
    again = mixing.mix(docs.repartition(3), lambda names: dict(zip(names, cycle((5, 2, 1)))), share=1.5, most=2.0, shards=6, block=50, parts=4)
    assert sorted(map(str, again.pieces.collect())) == sorted(map(str, pieces))


def test_pieces_of_one_pass_make_up_the_texts(docs):
    pieces = mixing.mix(docs, lambda names: dict.fromkeys(names, 1), block=64, shards=3, parts=4).pieces
    found = mixing.with_texts(pieces, docs).groupBy("source", "at", "doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts")).collect()
    whole = Counter((r.doc_id, "".join(p.text for p in r.parts)) for r in found)
    assert whole == Counter((r.doc_id, r.text) for r in docs.collect() if re.search(r"\S", r.text or ""))


def test_an_empty_corpus_gives_an_empty_mix(spark):
    mixed = mixing.mix(spark.createDataFrame([], DOCS), lambda names: {})
    assert mixed.pieces.isEmpty() and mixed.documents.isEmpty()
