"""Redaction inside texts, against a plain version; the personal data is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from sieve.functions.text import normalize_text
from sieve.operators import redaction
from sieve.operators.cells import distinct_cells
from sieve.operators.redaction import PATTERNS, redact_in_place
from sieve.plans import intake

# (text, header, whether it is a document line, expected text, expected matches)
CASES = [
    ("전화 010-1234-5678 또는 010-9876-5432, 2024-05-06까지", "비고", False, "전화 010-****-5678 또는 010-****-5432, 2024-05-06까지", 2),
    ("010-1234-5678", "", False, "010-****-5678", 1),
    ("🙂 user@example.com\u200b, 900101-1234567 🙂", "memo", False, "🙂 us**@example.com, 900101-1****** 🙂", 2),
    ("01012345678@example.com", "", False, "01*********@example.com", 1),
    ("card 4111 1111 1111 1111; passport M12345678; 12-34-567890-12.", "", False,
     "card 4111-11**-****-*111; passport M1234****; 12-34-5*****-**.", 3),
    ("이름: 홍길동 010-1234-5678", "", True, "이름: 홍*동 010-****-5678", 2),
    ("이름: 홍길동 010-1234-5678", "", False, "이름: 홍길동 010-****-5678", 1),
    ("홍길동", "성명", False, "홍*동", 0), ("0212345678", "전화", False, "021***5678", 0),
    ("서울특별시 강남구 테헤란로 123, 010-1234-5678", "", False, "서울특별시 강남구 **** ***,010-****-5678", 1),
    ("nothing  here", "", False, "nothing here", 0), ("", "", True, "", 0), (None, None, False, "", 0),
]


@pytest.fixture(scope="module")
def redacted(spark):
    rows = [(i, *case[:3]) for i, case in enumerate(CASES)]
    frame = spark.createDataFrame(rows, "id int, text string, header string, is_line boolean")
    return {r.id: (r.redacted, r.n_matches) for r in redact_in_place(frame).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_only_personal_data_is_masked(redacted, i):
    assert redacted[i] == CASES[i][3:], CASES[i]


def plain_engine(pattern: str) -> re.Pattern:
    """A detection pattern for Python's engine, whose character classes follow Unicode by default."""
    pattern = re.sub(r"\\x\{([0-9A-F]+)\}", lambda m: f"\\u{int(m[1], 16):04x}", pattern)
    return re.compile(re.sub(r"^\(\?\w+\)", "", pattern), re.I if pattern.startswith("(?i") else 0)


def test_matches_equal_a_plain_search(spark, small_dir):
    """Every cell has as many matches as a plain search finds, and keeps what stands around them."""
    engines = [plain_engine(p) for p in PATTERNS.values()]
    cells = distinct_cells(intake.sheet_cells(spark, small_dir)).select(
        "id", "header", F.coalesce(normalize_text(F.col("text")), F.lit("")).alias("text")).collect()
    found = {r.id: r for r in intake.redact_text_in_place(spark, small_dir).collect()}
    around = 0
    for cell in cells:
        taken = []
        for engine in engines:
            taken += [m.span() for m in engine.finditer(cell.text)
                      if not any(m.start() < b and a < m.end() for a, b in taken)]
        assert found[cell.id].n_matches == len(taken), cell
        if taken and not re.search("[시군구]", cell.text) and not re.search("주소|address", cell.header or "", re.I):
            around += 1
            assert found[cell.id].redacted.startswith(cell.text[:min(taken)[0]])
            assert found[cell.id].redacted.endswith(cell.text[max(taken)[1]:])
    assert around


def test_empty_table(spark):
    assert redact_in_place(spark.createDataFrame([], "id int, text string, header string, is_line boolean")).count() == 0


def test_only_texts_with_a_match_are_taken_apart(spark, monkeypatch):
    monkeypatch.setattr(redaction, "pattern_spans", lambda text, t: F.raise_error(F.lit("taken apart")).cast(redaction.SPAN))
    texts = spark.createDataFrame([(1, "2024-01-02 12:30", "", False)], "id int, text string, header string, is_line boolean")
    assert [tuple(r) for r in redact_in_place(texts).collect()] == [(1, "2024-01-02 12:30", 0)]
