"""Properties over generated rows (made up by Hypothesis for the tests)."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from fleetlens.operators.conform import INDIA, conform

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

hosts = st.one_of(st.none(), st.sampled_from(["IND-SRV-7", "us-cloud-1", "DE-HPC-150", "DE-cluster-1",
                                               " IND-SRV-6 ", "edge-gw-1", "ß-host"]))
times = st.one_of(st.none(), st.integers(0, 500).map(
    lambda m: datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(minutes=m)))
gauges = st.one_of(st.none(), st.integers(-50, 300).map(lambda v: v / 2))
rows = st.lists(st.tuples(hosts, times, gauges, gauges, gauges, gauges), max_size=60)


@SETTINGS
@given(st.lists(st.tuples(hosts, st.one_of(st.none(), st.text(max_size=20),
                                            st.just("2025-06-01 05:30:00")),
                          st.one_of(st.none(), st.integers(-5, 999)),
                          st.one_of(st.none(), st.integers(-5, 999))), max_size=40))
def test_conform_keeps_every_row(spark, raw):
    df = spark.createDataFrame(raw, INDIA.schema)
    assert conform(df, INDIA).count() == len(raw)


def newest_first_key(r):
    host, t, *g = r
    key = [t is None, -(t.timestamp()) if t else 0, host is None, host or ""]
    for v in g:
        key += [v is None, v or 0.0]
    return key
