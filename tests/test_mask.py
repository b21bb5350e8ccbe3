"""Masks: golden cases and the mask-twice law."""

import pytest
from pyspark.sql import functions as F

from sieve.functions.mask import mask_by_type, parse_types

# (type, input, expected); the personal data is made up for the test.
CASES = [
    ("name", "홍길동", "홍*동"), ("name", "이준", "이*"), ("name", "남궁민수", "남**수"), ("name", "김", "김"),
    ("passport", "M12345678", "M1234****"),
    ("driver_license", "12-34-567890-12", "12-34-5*****-**"), ("driver_license", "123456789012", "*********012"),
    ("rrn", "9001011234567", "900101-1******"), ("rrn", "no 900101-1234567", "no 900101-1******"),
    ("address", "서울특별시 강남구 테헤란로 123", "서울특별시 강남구 **** ***"),
    ("address", "경기도 성남시 분당구 정자동 1-2", "경기도 성남시 분당구 *** *-*"),
    ("address", "성남시 정자동 12", "성남시 *** **"),
    ("address", "부산시 중구 중앙대로 5, 101동 202호", "부산시 중구 **** *,101동 202호"),
    ("address", "12 Main St", "12 Main St"),
    ("email", "user@example.com", "us**@example.com"), ("email", "ab@example.com", "ab@example.com"),
    ("phone", "010-1234-5678", "010-****-5678"), ("phone", "+82 10 1234 5678", "+82 1* **** 5678"),
    ("phone", "123-4567", "123-4567"),
    ("card", "4111 1111 1111 1111", "4111-11**-****-*111"), ("card", "378282246310005", "3782-82****-**005"),
    ("card", "1234-5678-9012", "****-****-*012"),
    ("name", None, None), ("email", "", ""), ("unknown", "keep me", "keep me"),
    # Superscript and circled digits count as digits when digits are starred one by one.
    ("card", "1234-5678-901²", "****-****-*01²"), ("phone", "010-1234-567⑧", "010-****-567⑧"),
    ("address", "서울시 강남구 역삼로 ①", "서울시 강남구 *** *"),
]


@pytest.fixture(scope="module")
def masked(spark):
    df = spark.createDataFrame([(i, t, x) for i, (t, x, _) in enumerate(CASES)], "i int, t string, x string")
    return {r.i: r.m for r in df.select("i", mask_by_type(F.col("t"), F.col("x")).alias("m")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_golden(masked, i):
    assert masked[i] == CASES[i][2], CASES[i]


def test_masking_twice_equals_once(spark):
    rows = [(t, x) for t, x, _ in CASES if t in ("name", "email", "passport", "rrn") and x]
    df = spark.createDataFrame(rows, "t string, x string")
    once = mask_by_type(F.col("t"), F.col("x"))
    out = df.select(once.alias("a")).withColumn("t", F.lit(None)).collect()
    twice = df.withColumn("x", once).select(mask_by_type(F.col("t"), F.col("x")).alias("b")).collect()
    assert [r.a for r in out] == [r.b for r in twice]


def test_parse_types():
    assert parse_types("all") == parse_types("*") == parse_types(None)
    assert parse_types("email, Phone,bogus") == ["email", "phone"]


def test_address_of_thousands_of_words(spark):
    # Made up for the test; the work must grow with the text's length, not with a power of its number of words.
    text = "서울시 강남구 " + "테헤란로 12 " * 3000
    row = spark.createDataFrame([(text,)], "t string").select(mask_by_type(F.lit("address"), F.col("t")).alias("m")).first()
    assert row.m == ("서울시 강남구 " + "**** ** " * 3000).strip()
