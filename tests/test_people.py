"""Person attributes: RRN rules, regions, age bands, filters and counts."""

from pyspark.sql import functions as F

from sieve.functions import person as P
from sieve.operators import people as PP
from sieve.operators import reports as R
from sieve.operators.filters import apply_filters

# (input, lenient, strict, digits, masked) as (sex, year); the numbers are made up for the test.
RRN_CASES = [
    ("900101-1234567", ("남", 1990), ("남", 1990), ("남자", 1990), (None, None)),
    ("900101-1******", ("남", 1990), (None, None), ("남자", 1990), ("남", 1990)),
    ("050315-4234567", ("여", 2005), ("여", 2005), ("여자", 2005), (None, None)),
    ("850707-5234567", ("남", 1985), (None, None), (None, None), (None, None)),
    ("**0707-2******", ("여", None), (None, None), (None, None), (None, None)),
]


def test_rrn_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in RRN_CASES], "rrn string")
    out = PP.decode_rrn_table(df).collect()
    got = {r.rrn: r for r in out}
    for rrn, len_, strict, digits, masked in RRN_CASES:
        r = got[rrn]
        assert (r.lenient_gender, r.lenient_year) == len_
        assert (r.strict_gender, r.strict_year) == strict
        assert (r.digits_gender, r.digits_year) == digits
        assert (r.masked_gender, r.masked_year) == masked
    assert got["850707-5234567"].strict_month == "07"


def test_region_names(spark):
    cases = [("서울 강남구", "서울특별시"), ("부산시 중구", "부산광역시"), ("강원특별자치도 춘천시", "강원특별자치도"),
             ("강원도 춘천시", "강원도"), ("전북 전주시", "전라북도"), ("제주시 연동", "제주특별자치도"),
             ("Seoul", "Seoul"), ("   ", None), (None, None)]
    df = spark.createDataFrame(cases, "a string, e string")
    for r in df.select("e", P.region(F.col("a")).alias("g")).collect():
        assert r.g == r.e


def test_age_bands(spark):
    df = spark.createDataFrame([(25,), (-3,), (100,), (131,), (None,)], "a int")
    strict = [r[0] for r in df.select(P.age_band(F.col("a"))).collect()]
    lenient = [r[0] for r in df.select(P.age_band(F.col("a"), clamp=True)).collect()]
    assert strict == ["20s", "-10s", "100s", "130s", None]
    assert lenient == ["20s", "0s", "100s+", "100s+", None]


def test_prepare_people_masking_keeps_result(spark):
    # Made-up people; the RRN mask keeps the seven digits the derivations need.
    raw = spark.createDataFrame([("p", "s", 1, "9001011234567", "서울 강남구 역삼동"),
                                 ("p", "s", 2, "0503154234567", "경기 성남시")],
                                "source_path string, container string, row bigint, rrn string, address string")
    from sieve.operators.masking import mask_person_table
    masked = mask_person_table(raw, ["rrn", "address"])
    cols = ["row", "gender", "birth_year", "age_band", "region"]
    a = PP.prepare_people(raw).select(*cols).orderBy("row").collect()
    b = PP.prepare_people(masked).select(*cols).orderBy("row").collect()
    assert a == b
    assert a[0].age_band == "30s" and a[1].gender == "여"


def test_filters_strict_and_lenient(spark):
    df = spark.createDataFrame([("남", 1985, "서울시"), ("남", None, "서울"), ("여", 1990, "부산"), (None, 1999, "서울")],
                               "gender string, birth_year int, region string")
    strict = apply_filters(df, [("gender", "eq", "남"), ("birth_year", "between", (1980, 1999))])
    assert strict.count() == 1
    assert apply_filters(df, [("nope", "eq", "x")], mode="strict").count() == 0
    lenient = apply_filters(df, [("region", "CONTAINS", "서울|부산"), ("nope", "eq", "x"), ("gender", "eq", "")],
                            mode="lenient")
    assert lenient.count() == 4
    assert apply_filters(df, [("gender", "in", ["여"])]).count() == 1


def test_crosstab_dense_and_sparse(spark):
    df = spark.createDataFrame([("20s", "남"), ("20s", "남"), ("30s", "여"), (None, "여")], "b string, g string")
    sparse = R.group_counts(df.where(F.col("b").isNotNull()), ["b", "g"])
    dense = R.crosstab_dense(df, "b", "g")
    assert sparse.count() == 2
    rows = {(r.x, r.category): r.value for r in dense.collect()}
    assert rows == {("20s", "남"): 2, ("20s", "여"): 0, ("30s", "남"): 0, ("30s", "여"): 1}
    assert R.count_all(df.where(F.lit(False))).collect()[0].value == 0


def test_chart_shares_sum_to_one(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("b", "y", 1)], "x string, category string, value bigint")
    out = R.chart_series(counts).collect()
    assert len(out) == 4
    assert abs(sum(r.share for r in out) - 1.0) < 1e-12


def test_cap_some_keeps_top_k_of_capped_stats_only(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1), ("b", "y", 2), ("b", "z", 5)]
    counts = spark.createDataFrame(rows, "stat string, label string, n bigint")
    out = sorted(tuple(r) for r in R.cap_some(counts, ["a"], 2).collect())
    assert out == [("a", "x", 3), ("a", "y", 3), ("b", "x", 1), ("b", "y", 2), ("b", "z", 5)]


def test_sort_counts_orders_labels_as_text(spark):
    counts = spark.createDataFrame([("10s", 1), ("100s+", 2), ("9s", 3)], "x string, value bigint")
    assert [r.x for r in R.sort_counts(counts).collect()] == ["100s+", "10s", "9s"]


def test_counts_reject_a_third_key_and_honour_limit(spark):
    import pytest
    df = spark.createDataFrame([("a", "x", "p"), ("a", "y", "q"), ("b", "x", "p"), (None, "x", "p")],
                               "k1 string, k2 string, k3 string")
    with pytest.raises(ValueError):
        R.group_counts(df, ["k1", "k2", "k3"])
    assert R.group_counts(df, ["k1", "nope"]).count() == 3
    top = R.value_counts(df, "k1", limit=2).collect()
    assert [(r.x, r.value) for r in top] == [("a", 2), ("(빈값)", 1)]
