"""Operators on documents, checked by plain Python over small texts made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import caps, chosen_path, packing, personal_data, quality, secret_scan, sharding, toxicity, wavelet, winnowing
from fleetlens.llm.spans import written
from fleetlens.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, extra string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su") for b in ("n", "l", "ster", "ve", "ti", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, a repeated row, a very long text and odd characters."""
    texts = [None, "", "one", "two  words\n here", prose(1, 30_000), "é ñ 한국어 😀 end", prose(2, 50), prose(2, 50)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(6, texts[6], "x"), (None, "no id", "x")], DOCS).cache()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name):
    encoder, whole = WordEncoder(tokenizer(name), max_words=5), Tokenizer.from_file(tokenizer(name))
    for text in ["a b", " a  b ", "a\n b", "don't, it's 5pm...", "ΑΣ. x́ ́y", "<|endoftext|> a", "a  b!?", prose(3, 60)]:
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_lines_marks_and_odd_letters_encode_as_whole_texts_do(name):
    encoder, draw = WordEncoder(tokenizer(name), max_words=50, plain=True), random.Random(5)
    whole = Tokenizer.from_file(tokenizer(name))
    whole.encode_special_tokens = True
    parts = [*"aZéßñİŉǆſª'_.,;-*#&/()<|>09 \n\r\t", " ", "\n", "u\u0301", "'s", "\u3000", "中", "가", "!\n", "<|endoftext|>"]
    for _ in range(3000):  # texts made up for the test
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_a_shard_answers_as_its_ids_do():
    ids = np.random.default_rng(1).zipf(1.3, 150_000).clip(1, 900).astype("<u4")
    shard = wavelet.Shard(pa.BufferReader(b"".join(wavelet.build(ids, [None, 7], [10, len(ids)]))))
    assert np.array_equal(shard.all(), ids) and shard.doc_ids == [None, 7]
    for token in (1, 2, int(ids[-1]), 5000):
        at = np.flatnonzero(ids == token)
        assert shard.count(token) == len(at) and shard.count(token, 99_999) == int((at < 99_999).sum())
        if len(at):
            assert shard.find(token, len(at) - 1) == at[-1] and shard.find(token, 0) == at[0]
    assert [shard.token(k) for k in (0, 70_000, 149_999)] == [ids[0], ids[70_000], ids[-1]]


def test_token_files_keep_every_document(spark, docs):
    path = tokenizer("byte_bpe_50k.json")
    encoder, start = WordEncoder(path), 0
    found = wavelet.read_documents(wavelet.write_shards(docs, path, 2, shard_tokens=100), 3).orderBy("start").collect()
    for row, got in zip(docs.orderBy("doc_id", "text").collect(), found, strict=True):
        ids = encoder.encode(row.text) + (2).to_bytes(4, "little")
        assert tuple(got) == (row.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_packing_leaves_no_gap_and_no_token_out(spark, docs):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, path, 1, window=64)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    assert [r.sequence_id * 64 + r.offset for r in rows] == np.cumsum([0] + [r.length for r in rows])[:-1].tolist()
    encoder = WordEncoder(path)
    whole = sorted(encoder.encode(r.text) + (1).to_bytes(4, "little") for r in docs.collect())
    joined, current = [], b""
    for r in rows:
        current += r.ids
        if r.start + r.length == r.doc_tokens:
            joined.append(current)
            current = b""
    assert sorted(joined) == whole
    assert {len(r.input_ids) for r in packing.sequences(pieces, 64, pad_id=9).collect()} == {64}


def test_known_identifiers_and_those_in_learned_contexts(spark):
    """All identifiers are made up."""
    texts = [f"please call me at +1 (200) 555-{1000 + i} now" for i in range(30)] + ["please call me at ext.5512 now", "mail a.b@c.example or 10.0.0.300 10.0.0.3", None, "4111 1111 1111 1111 then 4111 1111 1111 1112", "1" * 50_000, "x" * 50_000 + "@"]
    df = spark.createDataFrame([*enumerate(texts), (None, "please call me at ext.7734 now")], "doc_id long, text string")
    out = {r.doc_id: (r.base, r.spans) for r in personal_data.find(df).select("doc_id", written(F.col("base")).alias("base"), written(F.col("spans")).alias("spans")).collect()}
    assert out[0] == ("phone:18:35",) * 2
    assert out[30] == out[None] == ("", "phone:18:26")
    assert out[31] == ("email:5:18,ip:33:41",) * 2
    assert out[33] == ("card:0:19",) * 2 and out[32] == out[34] == out[35] == ("", "")
    masked = {r.doc_id: r.text for r in personal_data.mask(df).collect()}
    assert masked[0] == masked[None] == "please call me at [phone] now" and masked[30] == "please call me at [phone] now" and masked[32] is None


def test_a_ledger_scans_each_content_once(spark):
    """All secrets are made up."""
    key = "AKIA" + "B" * 16
    df = spark.createDataFrame([("a", f"id {key}"), ("b", f"id {key}"), ("c", None), ("d", "Password: hunter22 secret=abc " + "0af1" * 6)], "path string, text string")
    ledger = secret_scan.Ledger(spark)
    found = lambda rows, rules=secret_scan.RULES: {r.path: r.s for r in secret_scan.scan_history(rows, ledger, rules).select("path", written(F.col("spans")).alias("s")).collect()}
    first = found(df)
    assert first == {"a": "access:3:23", "b": "access:3:23", "c": "", "d": "assign:0:18,hex:30:54"}
    scans = spark.read.parquet(f"{ledger.folder}/scans")
    n = scans.count()
    assert n == 3 * len(secret_scan.RULES) and found(df) == first
    assert spark.read.parquet(f"{ledger.folder}/scans").count() == n
    newer = [secret_scan.Rule("access", "AKIA", version=2)]
    assert found(df, newer)["a"] == "access:3:7"
    assert spark.read.parquet(f"{ledger.folder}/scans").count() == n + 3


def same_groups(texts: list, width: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("sizes", [{}, {"node_size": 8, "depth": 2, "room_shingles": 300}])
def test_near_duplicate_documents_match_brute_force(spark, sizes):
    texts: list = [None, "", "a b", "A B", "a b c"] + [prose(i, 60) for i in range(20)]
    for i in range(60):  # copies with a few words changed, some of them beyond the limit
        words = prose(99, 80).split()
        for k in random.Random(i).sample(range(80), i % 5):
            words[k] = f"w{i}"
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r.component_id for r in chosen_path.near_duplicates(df, **sizes).collect()}
    assert [out[i] for i in range(len(texts))] == same_groups(texts, 5, 80)


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(300, 32))
    v[100:200] = v[100] + rng.normal(size=(100, 32)) * rng.uniform(0, 0.6, (100, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(300, v[0].tolist()), (301, None), (302, [0.0] * 32), (303, [float("nan")] * 32), (304, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = {r.vec_id: r for r in caps.near_duplicates(df).collect()}
    unit = np.vstack([v, v[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    got = np.array([out[i].n_links for i in range(301)])
    assert got.sum() >= 0.99 * links.sum() and (got <= links).all() and out[300].component_id == 0
    assert all(out[i].n_links == 0 and out[i].kept for i in range(301, 305))


def test_contamination_matches_brute_force(spark):
    items = [(0, prose(7, 30)), (1, "just four short words"), (2, None), (3, prose(7, 12) + " tail"), (None, prose(8, 20))]
    texts = [None, "x " + prose(7, 30).upper() + ", y", " ".join(prose(7, 30).split()[5:16]), " ".join(prose(7, 30).split()[5:14]), "Just four-short words!", prose(8, 20), prose(1, 20_000)]
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    df, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for file_words in (10, 1_000_000):
        for r in winnowing.contamination(df, benchmark, file_words=file_words).collect():
            w, hit, found = words(texts[r.doc_id]), set(), set()
            for item, text in items:
                x = words(text)
                n = min(10, len(x))
                for k in range(len(x) - n + 1 if n else 0):
                    for at in range(len(w) - n + 1):
                        if w[at : at + n] == x[k : k + n]:
                            hit |= set(range(at, at + n))
                            found |= {str(item)} if item is not None else set()
            assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))


def test_few_records_move_when_shards_are_added(spark):
    df = spark.range(20_000).withColumns({"a": sharding.shard_of(F.col("id"), 9), "b": sharding.shard_of(F.col("id"), 10), "w": sharding.shard_of(F.col("id"), {0: 1.0, 1: 3.0, 2: 0.0})})
    assert {r.b for r in df.filter("a != b").select("b").distinct().collect()} == {9}
    assert df.filter("a != b").count() == pytest.approx(2000, rel=0.15)
    assert df.filter("w = 1").count() == pytest.approx(15_000, rel=0.05)
    slots = sharding.with_slots(df, "a", "id", parts=4).groupBy("a").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert all(r.n == r.d == r.m + 1 for r in slots)


@pytest.mark.parametrize("known", [2, 20])
def test_quality_is_learned_for_held_out_documents(spark, data_root, known):
    """With half of the labels and with a twentieth, co-training must not cost accuracy."""
    d = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/labels.parquet")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(known))
    held = docs.join(labels.filter(part == 1), "doc_id")

    def right(rounds: int) -> float:
        model = quality.fit(docs, labels.filter(part == 0), rounds=rounds)
        return held.select(F.avg(((quality.judgement(model)["both"] >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]

    alone, together = right(0), right(2)
    assert together >= alone and together >= (0.98 if known == 2 else 0.93)


def test_quality_without_labels_text_or_rows(spark):
    rows = [(1, None, None, None, 1.0), (2, "", "en", "s", 1.0), (3, "Long. " * 400_000, "en", "s", 1.0), (None, "A b.", None, "s", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, content double")
    labels = lambda *pairs: spark.createDataFrame(pairs, "doc_id long, quality int")
    judged = lambda model, df: [r.p for r in df.select(quality.judgement(model)["both"].alias("p")).collect()]
    assert judged(quality.fit(docs, labels()), docs) == [0.5] * 4
    assert all(0 <= p <= 1 for p in judged(quality.fit(docs, labels((1, 0), (2, 1), (3, 1), (3, 0), (None, 1))), docs))
    assert judged(quality.fit(docs.limit(0), labels((1, 0), (2, 1))), docs.limit(0)) == []


def test_toxic_words_are_learned_for_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/labels.parquet")
    train = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    known = toxicity.learn(docs, labels.filter(train))
    out = docs.join(labels.filter(~train), "doc_id").select("toxic", (toxicity.toxicity(known) >= toxicity.TOXIC).alias("caught"), F.lower("text").rlike("idiot|moron|scum").alias("plain"))
    assert out.filter("plain").count() > 50 and out.filter("plain and not caught").isEmpty()
    assert out.filter("caught and toxic = 1").count() >= 0.8 * out.filter("toxic = 1").count()
    assert out.filter("caught and toxic = 0").count() <= 0.005 * out.filter("toxic = 0").count()
    assert toxicity.learn(docs, labels.filter("toxic = 0")) == {}


def test_the_pipeline_drops_toxic_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, sf001)
    assert kept.filter(F.lower("text").rlike("idiot|moron|scum")).isEmpty() and kept.count() > 0.7 * docs.count()


def test_the_pipeline_judges_rows_with_repeated_and_missing_ids_by_their_text(spark, scratch):
    a, b, c, leak = prose(21, 60), prose(22, 60), prose(23, 60), prose(24, 30)
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, b + " end"), (None, leak), (4, leak + " x"), (4, prose(25, 60)), (5, None), (5, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = lambda out: sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    unique = corpus_pipeline.drop_near_duplicates(spark, df, scratch)
    left = [(1, a), (2, b), (3, c), (4, prose(25, 60)), (5, None)]
    assert texts(unique) == sorted([*left, (4, leak + " x")], key=str) and unique.columns == df.columns
    assert texts(corpus_pipeline.drop_contaminated(spark, df, scratch)) == sorted([r for r in rows if leak not in (r[1] or "")], key=str)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack(none, tokenizer("word_bpe_49k.json"), 1).isEmpty()
    assert personal_data.find(none).isEmpty() and chosen_path.near_duplicates(none).isEmpty()
    assert winnowing.contamination(none, items).isEmpty()
    assert caps.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
    assert wavelet.read_documents(wavelet.write_shards(none, tokenizer("byte_bpe_50k.json"), 2), 2).isEmpty()
