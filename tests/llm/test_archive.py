"""Web archives: round trips and what is skipped."""

from fleetlens.llm import archive, warc


def test_pages_survive_and_repeats_become_revisits(spark):
    long = "<p>é" + "x" * 200
    rows = [(3, "http://a.example", long), (1, None, long), (2, "u\r\nv", "short"), (4, "u", "short"), (5, "u", None)]
    out = {r.page_id: r for r in archive.page_index(spark, archive.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in out.items()} == {
        1: ("response", None, len(long.encode())), 3: ("revisit", 1, len(long.encode())), 2: ("response", None, 5), 4: ("response", None, 5), 5: ("response", None, 0)}
    assert out[1].payload_digest == out[3].payload_digest


def test_filters_reach_the_reader():
    reader = warc.Reader({"path": "/none"})
    by_type, by_size = warc.EqualTo(("record_type",), "response"), warc.EqualTo(("payload_length",), 5)
    assert list(reader.pushFilters([by_type, by_size])) == [by_size]
    assert reader.wanted == {"warc-type": {"response"}}


def test_filtered_records_and_unwanted_payloads_are_skipped(spark, scratch):
    warc.register(spark)
    rows = [("response", f"<r{i}>", "u", None, b"x" * i) for i in range(5)] + [("revisit", "<v>", "u", "<r4>", b"xxxx")]
    df = spark.createDataFrame(rows, "record_type string, record_id string, target_uri string, refers_to string, payload binary")
    for compression in ("gzip", "none"):
        path = f"{scratch}/{compression}"
        df.write.format("warc").option("compression", compression).mode("append").save(path)
        read = spark.read.format("warc").load(path)
        assert sorted((r.record_id, r.payload and len(r.payload)) for r in read.filter("record_type = 'response'").collect()) == [(f"<r{i}>", i or b"") for i in range(5)]
        assert read.filter("record_id in ('<r2>', '<v>')").count() == 2
        bare = spark.read.format("warc").option("payload", "false").load(path).collect()
        assert all(r.payload is None for r in bare) and sum(r.payload_length for r in bare) == 14
