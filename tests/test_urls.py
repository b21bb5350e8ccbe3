"""URL parsing and features against Python's urllib, and the corpus operators."""

import re
from urllib.parse import urlparse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sieve.functions import url as U
from sieve.operators import urls as UR


def _python(u):
    try:
        p = urlparse(u)
        parts = (p.scheme, p.hostname or "", p.path, True)
        feats = (len(u), u.count("."), int(bool(re.search(r"\d+\.\d+\.\d+\.\d+", u))), len(re.findall(r"[^\w]", u)),
                 int("@" in u), len(p.path), len(re.findall(r"\d", u)))
    except ValueError:
        parts, feats = (None, None, None, False), (None,) * 7
    return parts, feats


def _spark(spark, urls):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    df = U.with_url_parts(df, "url", "_p_")
    df = U.with_features(df, "url", scaled=False)
    rows = df.orderBy("i").collect()
    return [((r._p_scheme, r._p_host, r._p_path, r._p_valid), tuple(r[f] for f in U.FEATURES)) for r in rows]


FIXED = ["https://a.example.com/x/1?q=2", "a.example.com/x/1?q=2", "http://u@192.0.2.1/a;b", "example.com:8080/x",
         " \tHTTP://Ex.COM:80/p;x/y;z?q#f", "http://[bad.example/x", "//host.example/p", "mailto:x@y.example",
         "https://가나.example/경로", "", "ftp://h/x;type=a"]


def test_fixed_urls_agree_with_urllib(spark):
    got = _spark(spark, FIXED)
    assert got == [_python(u) for u in FIXED]
    assert got[0][1] == (29, 2, 0, 9, 0, 4, 2)
    assert got[3][1] == (18, 1, 0, 3, 0, 6, 4)


ALPHABET = st.sampled_from(list("ab.:/?#@;[]-_ 019Zé한\t") + ["http://", "https://", "//", "www."])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=200, max_size=200))
def test_random_urls_agree_with_urllib(spark, urls):
    assert _spark(spark, urls) == [_python(u) for u in urls]


def test_scaled_features_and_normalise(spark):
    df = spark.createDataFrame([("  https://a.example.com/x/1?q=2 ",), ("HTTP://A.example/" + "x" * 80,)], "url string")
    df = U.with_normalized_url(df, "url", "norm")
    out = U.with_features(df, "norm", scaled=True).collect()
    assert out[0].norm == "a.example.com/x/1?q=2"
    assert out[0].url_length == 0 and abs(out[0].path_length - __import__("math").log1p(17)) < 1e-12
    assert out[1].norm.startswith("HTTP://") and out[1].url_length == 1


def test_merge_prefers_benign_first_row(spark):
    rows = [(0, "benign", "u1", 0), (5, "phishing", "u1", 1), (1, "benign", "u2", 1), (2, "benign", "u2", 0),
            (3, "phishing", "u3", 1), (4, "benign", None, 0)]
    corpus = spark.createDataFrame(rows, "line_id bigint, list_name string, url string, label int")
    merged = {r.url: (r.label, r.list_name, r.n_rows) for r in UR.merge_url_corpus(corpus).collect()}
    assert merged == {"u1": (0, "benign", 2), "u2": (1, "benign", 2), "u3": (1, "phishing", 1)}
    conflicts = {r.url: (r.labels, r.kept_label) for r in UR.corpus_label_conflicts(corpus).collect()}
    assert conflicts == {"u1": ([0, 1], 0), "u2": ([0, 1], 1)}


def test_split_is_stable_and_near_20_percent(spark):
    df = spark.range(0, 30000).select(F.concat(F.lit("https://h"), F.col("id").cast("string")).alias("url"))
    a = UR.train_test_split(df)
    share = a.where(F.col("split") == "test").count() / 30000
    assert abs(share - 0.2) < 0.01
    b = UR.train_test_split(df.orderBy(F.rand(7)))
    assert a.join(b, ["url", "split"]).count() == 30000


def test_balance_matches_brute_force(spark):
    rows = [(f"n{i}", 0) for i in range(500)] + [(f"p{i}", 1) for i in range(120)]
    df = spark.createDataFrame(rows, "url string, label int")
    out = UR.balance_classes(df)
    hashed = df.where("label = 0").select("url", UR.seeded_hash(F.col("url")).alias("h")).collect()
    expected = {r.url for r in sorted(hashed, key=lambda r: (r.h, r.url))[:120]}
    got = {r.url for r in out.where("label = 0").collect()}
    assert got == expected and out.where("label = 1").count() == 120


def test_blocklist_match_is_exact(spark):
    bl = spark.createDataFrame([("http://bad.example.com", None), ("http://bad.example.com", None)],
                               "url string, listed_at timestamp")
    checks = spark.createDataFrame([(1, "http://bad.example.com"), (2, "https://bad.example.com"),
                                    (3, "http://bad.example.com/"), (4, "HTTP://bad.example.com")],
                                   "check_id bigint, url string")
    got = {r.check_id: r.listed for r in UR.blocklist_match(checks, bl).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_host_features(spark):
    import datetime as dt
    utc = dt.timezone.utc
    snap = spark.createDataFrame([
        ("a.example", [dt.datetime(2024, 12, 31, 12, tzinfo=utc), dt.datetime(2000, 1, 1, tzinfo=utc)], 0),
        ("b.example", [], None), ("c.example", None, 300)],
        "host string, creation_dates array<timestamp>, soa_ttl int")
    hosts = spark.createDataFrame([("a.example",), ("b.example",), ("c.example",), ("z.example",)], "host string")
    got = {r.host: (r.domain_created_days, r.soa_default_ttl) for r in UR.host_features(hosts, snap).collect()}
    assert got == {"a.example": (0, 0), "b.example": (-1, -1), "c.example": (-1, 300), "z.example": (-1, -1)}
