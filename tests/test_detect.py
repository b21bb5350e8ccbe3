"""Detection: golden cases, laws and the single-type rule."""

import pytest
from pyspark.sql import functions as F

from sieve.functions.detect import DETECTION_ORDER, classify_pii, detector_flags, pii_type
from sieve.functions.text import normalize_text

# (text, header, detector type, type after the header fallback); the personal data is made up for the test.
CASES = [
    ("user@test.co.kr", "이메일", "email", "email"),
    ("010-1234-5678", "연락처", "phone", "phone"),
    ("+82 10 1234 5678", None, "phone", "phone"),
    ("900101-1234567", None, "rrn", "rrn"),
    ("4111-1111-1111-1111", None, "card", "card"),
    ("카드번호", "신용카드", None, None),
    ("M1234567", None, "passport", "passport"),
    ("12-34-567890-12", None, "driver_license", "driver_license"),
    ("123456789012", "운전면허", "driver_license", "driver_license"),
    ("서울특별시 강남구 테헤란로 123", "주소", "address", "address"),
    ("대한민국 서울시 강남구 역삼동 123-45", None, "address", "address"),
    ("홍길동", "성명", "name", "name"),
    ("기본급여", "지급항목", None, None),
    ("건강보험", "공제항목", None, None),
    ("홍길동", None, None, None),
    ("김세진", "성명", None, "name"),
    ("Jane Doe", "Name", None, "name"),
    ("02-123-4567", "연락처", None, "phone"),
    ("010–1234–5678", None, "phone", "phone"),
    ("9001011234567", "전화", "phone", "phone"),
    ("123456789012", None, None, None),
    ("123456789012", "company", "card", "card"),
    ("없음", "Email 주소", "address", "address"),
    ("여권M1234567", None, None, None),
    ("a@example.com 010-1234-5678", None, "email", "email"),
]


@pytest.fixture(scope="module")
def typed(spark):
    df = spark.createDataFrame([(i, t, h) for i, (t, h, _, _) in enumerate(CASES)], "i int, text string, header string")
    df = df.withColumn("norm", normalize_text(F.col("text")))
    out = df.select("i", classify_pii(F.col("norm"), F.col("header")).alias("p11"),
                    pii_type(F.col("norm"), F.col("header")).alias("p12"))
    return {r.i: (r.p11, r.p12) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_golden(typed, i):
    text, header, p11, p12 = CASES[i]
    assert typed[i] == (p11, p12), (text, header)


def test_kim_sejin_is_stopped_by_the_tax_word(spark):
    # '세' is a payroll stop word, so this name needs the header fallback.
    df = spark.createDataFrame([("김세진", "성명")], "text string, header string")
    flags = detector_flags(F.col("text"), F.col("header"))
    assert df.select(flags["name"]).first()[0] is False


def test_header_case_does_not_matter(spark):
    rows = [(t, h) for t, h, _, _ in CASES if h]
    df = spark.createDataFrame(rows, "text string, header string")
    norm = normalize_text(F.col("text"))
    a = [r[0] for r in df.select(classify_pii(norm, F.col("header"))).collect()]
    b = [r[0] for r in df.select(classify_pii(norm, F.upper(F.col("header")))).collect()]
    assert a == b


def test_empty_text_gives_no_type(spark):
    df = spark.createDataFrame([("", "이메일"), ("​", "주민번호"), (None, "연락처")], "text string, header string")
    norm = normalize_text(F.col("text"))
    flags = detector_flags(norm, F.col("header"))
    row = df.select(classify_pii(norm, F.col("header")), *[flags[t] for t in DETECTION_ORDER]).collect()
    for r in row:
        assert r[0] is None
        assert not any(r[1:])


def test_normalize_is_idempotent_and_trimmed(spark):
    texts = ["  a​ b  ", "　x—y\t\nz ", "", "a  b", "﻿"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("n", normalize_text(F.col("t")))
    out = df.withColumn("nn", normalize_text(F.col("n"))).collect()
    for r in out:
        assert r.n == r.nn
        assert "  " not in r.n and r.n == r.n.strip()
    assert [r.n for r in out][:2] == ["a b", "x-y z"]
