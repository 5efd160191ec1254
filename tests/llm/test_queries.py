"""The queries over whole tables against plain Python. All identifiers, secrets and pages are made up."""

import re
import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from fleetlens.llm import personal_data, queries, secret_scan

TEXTS = [
    None, "", "mail a.b+c@x-y.example.org, or d@e", "10.0.0.1.2 and 300.1.1.1 and 1.2.3.004", "+1 (200) 555-0100 +12 34", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "Password: hunter22 and api_key='abcdef12' token=ab", "AKIA" + "Z9" * 9 + " " + "0af1" * 7 + " secret = " + "x" * 9, "é 한 +44 20 7946 0958. ok 😀 z@w.example",
    "word " * 60_000 + "last@mail.example passwd:abcdefgh", "same b@c.example", "same b@c.example",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Odd texts with ids that leave gaps, a column that clashes with an operator's, and repeated pages."""
    d = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3 * i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string, text_key string").write.parquet(f"{d}/documents.parquet")
    page = "<p>é" + "x" * 200
    pages = [(i, "u", page if i % 3 else "short" if i % 2 else None) for i in range(40)] + [(90, None, "y" * 3_000_000), (91, "u", "y" * 3_000_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{d}/pages.parquet")
    return d


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


digits = lambda s: re.sub(r"[^0-9]", "", s)
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def brute(text: str | None, kinds: dict) -> tuple:
    spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if ok(m)]
    found = [s for _, _, s in sorted(spans)]
    return *(sum(s.startswith(k + ":") for s in found) for k in kinds), sha256(",".join(found).encode()).hexdigest()


@pytest.mark.parametrize("query, kinds", [(queries.personal_data_spans, PERSONAL), (queries.secret_spans, SECRETS)])
def test_spans_match_plain_patterns(spark, folder, query, kinds):
    out = {r.doc_id: tuple(r)[1:-1] for r in query(spark, folder).collect()}
    assert out == {3 * i: brute(t, kinds) for i, t in enumerate(TEXTS)}


def test_documents_fill_their_shards(spark, folder):
    rows = queries.shard_assignment(spark, folder).collect()
    size = lambda t: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {3 * i: size(t) for i, t in enumerate(TEXTS)}
    shards: dict[int, list] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_archives_tell_of_each_page(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first: dict[bytes, int] = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    again = lambda i, p: len(p) >= 100 and first[p] != i
    assert {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, folder).collect()} == {
        i: (len(p), sha256(p).hexdigest(), "revisit" if again(i, p) else "response", first[p] if again(i, p) else None) for i, p in pages.items()}


def test_masked_documents_hold_no_secret_and_keep_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert out.columns == docs.columns and out.count() == len(TEXTS)
    found = secret_scan.with_secrets(out, "text", "found")
    assert found.filter("size(found) > 0").isEmpty() and personal_data.find(out).filter("size(spans) > 0").isEmpty()


def test_columns_of_any_name_pass_through_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 as _key", "2 as _spans", "3 as row", "4 as `group`", "5 as `a.b`")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == {3 * i for i in range(len(TEXTS) - 1)}


def test_empty_tables_give_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for query in (queries.secret_spans, queries.shard_assignment, queries.archived_pages, queries.document_quality, queries.source_mixture, corpus_pipeline.run):
        assert query(spark, scratch).isEmpty(), query
