"""Personal-data detectors as Column expressions.

Every detector reads the normalised cell text and, for its label test, the
cell's header: a label matches when the lower-cased header contains one of
the type's label substrings. Digits are ASCII digits; word boundaries follow
Unicode word characters, so ``여권M1234567`` is not a passport number.

The first detector that fires decides the type, in the order email, phone,
rrn, card, passport, driver_license, address, name. Cells the detectors miss
can still be typed by an exact match of their header (``header_fallback``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import WS, strip_ws

PII_TYPES = ["name", "passport", "driver_license", "rrn", "address", "email", "phone", "card"]
DETECTION_ORDER = ["email", "phone", "rrn", "card", "passport", "driver_license", "address", "name"]

# Header substrings that mark a column as holding a type (compared lower-cased).
LABELS = {
    "name": ["이름", "성명", "성 명", "name", "full name"],
    "email": ["이메일", "email", "e-mail"],
    "phone": ["연락처", "전화", "휴대폰", "phone", "tel"],
    "address": ["주소", "address"],
    "passport": ["여권", "passport"],
    "driver_license": ["운전면허", "driver", "dl"],
    "card": ["카드", "신용카드", "card", "pan"],
}

# Words that rule a cell out as a name (payroll items, insurance, titles).
NAME_STOP_WORDS = ["급여", "항목", "세", "보험", "수당", "지원", "금", "연금", "합계", "공제", "지급", "식대", "직위", "소속"]

# Region names that hint at a Korean address.
ADDRESS_REGIONS = ["대한민국", "서울", "부산", "대구", "인천", "광주", "대전", "울산", "세종",
                   "경기", "강원", "충북", "충남", "전북", "전남", "경북", "경남", "제주"]

# Exact headers (trimmed, lower-cased) that type a cell the detectors missed.
FALLBACK_HEADERS = {
    "name": ["성명", "이름", "한글이름", "영문이름", "대표자", "담당자", "name", "full name"],
    "email": ["이메일", "email", "email 주소"],
    "phone": ["연락처", "전화", "전화번호", "mobile", "phone"],
    "address": ["주소", "집주소", "address"],
}

_S = f"{WS}"  # one whitespace character
_NOD = "(?<![0-9])"
_NOD_AFTER = "(?![0-9])"

EMAIL_RE = r"(?iU)\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b"
KR_PHONE_RE = _NOD + f"01[016789][-{WS[1:-1]}]?[0-9]{{3,4}}[-{WS[1:-1]}]?[0-9]{{4}}" + _NOD_AFTER
INTL_PHONE_RE = (
    _NOD + f"(?:\\+82|00{_S}?82)[-{WS[1:-1]}]?1[016789][-{WS[1:-1]}]?[0-9]{{3,4}}"
    f"[-{WS[1:-1]}]?[0-9]{{4}}" + _NOD_AFTER
)
E164_RE = _NOD + r"\+?[0-9]{8,15}" + _NOD_AFTER
RRN_RE = _NOD + r"[0-9]{6}-?[0-9]{7}" + _NOD_AFTER
_SEP = f"[-{WS[1:-1]}]?"
CARD16_RE = _NOD + f"[0-9]{{4}}{_SEP}[0-9]{{4}}{_SEP}[0-9]{{4}}{_SEP}[0-9]{{4}}" + _NOD_AFTER
CARD465_RE = _NOD + f"[0-9]{{4}}{_SEP}[0-9]{{6}}{_SEP}[0-9]{{5}}" + _NOD_AFTER
PASSPORT_RE = r"(?U)\b[A-Z]{1,2}[0-9]{7,8}\b"
PASSPORT_LABELLED_RE = r"[A-Z].*[0-9]"
DL_HYPHEN_RE = _NOD + r"[0-9]{2}-[0-9]{2}-[0-9]{6}-[0-9]{2}" + _NOD_AFTER
DL_12_RE = _NOD + r"[0-9]{12}" + _NOD_AFTER
ADDRESS_HINT_RE = "(" + "|".join(ADDRESS_REGIONS) + ")"
NAME_RE = r"^[가-힣]{2,4}$"


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def lower_header(header: Column) -> Column:
    """The header as labels are compared with it."""
    return F.lower(F.coalesce(header, F.lit("")))


def has_label(lowered: Column, pii_type: str) -> Column:
    """Lower-cased header contains one of the type's label substrings."""
    return _any([lowered.contains(lbl.lower()) for lbl in LABELS[pii_type]])


def digit_count(norm: Column) -> Column:
    """Number of ASCII digits in the text (0 for null)."""
    return F.coalesce(F.length(F.regexp_replace(norm, "[^0-9]+", "")), F.lit(0))


def detector_flags(norm: Column, header: Column, n_digits: Column | None = None,
                   lowered: Column | None = None) -> dict[str, Column]:
    """The eight detectors, each true or false, on normalised text.

    ``n_digits`` (the text's ASCII digit count, see ``digit_count``) lets
    each digit-based detector skip its patterns when the text cannot hold
    enough digits: a phone needs 8, a passport 7, a licence and a card 12,
    a resident number 13. Pass it as a precomputed column to count once,
    and likewise ``lowered`` (see ``lower_header``), which every label test reads.
    """
    h = lower_header(header) if lowered is None else lowered
    present = F.coalesce(norm, F.lit("")) != ""
    s = F.coalesce(norm, F.lit(""))
    nd = digit_count(s) if n_digits is None else n_digits
    flags = {
        "email": (s.contains("@") & s.rlike(EMAIL_RE)) | (has_label(h, "email") & s.contains("@")),
        "phone": (nd >= 8) & (s.rlike(KR_PHONE_RE) | s.rlike(INTL_PHONE_RE)
                              | (has_label(h, "phone") & s.rlike(E164_RE))),
        "rrn": (nd >= 13) & s.rlike(RRN_RE),
        "card": (nd >= 12) & (s.rlike(CARD16_RE) | s.rlike(CARD465_RE)
                              | (has_label(h, "card") & nd.between(12, 19))),
        "passport": (nd >= 1) & (s.rlike(PASSPORT_RE)
                                 | (has_label(h, "passport") & s.rlike(PASSPORT_LABELLED_RE))),
        "driver_license": (nd >= 12) & (s.rlike(DL_HYPHEN_RE)
                                        | (has_label(h, "driver_license") & s.rlike(DL_12_RE))),
        "address": has_label(h, "address")
        | (s.rlike("[시군구]") & s.rlike("[동읍면리로길]") & s.rlike(ADDRESS_HINT_RE)),
        "name": has_label(h, "name")
        & ~_any([s.contains(w) for w in NAME_STOP_WORDS])
        & s.rlike(NAME_RE),
    }
    return {k: present & v for k, v in flags.items()}


def classify_pii(norm: Column, header: Column, n_digits: Column | None = None, lowered: Column | None = None) -> Column:
    """The first detector that fires, in detection order; null when none does."""
    flags = detector_flags(norm, header, n_digits, lowered)
    out = F.lit(None).cast("string")
    for t in reversed(DETECTION_ORDER):
        out = F.when(flags[t], F.lit(t)).otherwise(out)
    return out


def header_fallback(norm: Column, header: Column, lowered: Column | None = None) -> Column:
    """Type from an exact (trimmed, lower-cased) header, for cells the detectors missed.

    A name header also needs 1 to 50 characters once spaces and '·' are removed;
    the other headers type the cell whatever its text.
    """
    h = strip_ws(lower_header(header) if lowered is None else lowered)
    core_len = F.length(F.regexp_replace(F.coalesce(norm, F.lit("")), "[ ·]", ""))
    return (
        F.when(h.isin(FALLBACK_HEADERS["name"]),
               F.when(core_len.between(1, 50), F.lit("name")))
        .when(h.isin(FALLBACK_HEADERS["email"]), F.lit("email"))
        .when(h.isin(FALLBACK_HEADERS["phone"]), F.lit("phone"))
        .when(h.isin(FALLBACK_HEADERS["address"]), F.lit("address"))
    )


def pii_type(norm: Column, header: Column, n_digits: Column | None = None, lowered: Column | None = None) -> Column:
    """Detector type, else the header fallback type."""
    return F.coalesce(classify_pii(norm, header, n_digits, lowered), header_fallback(norm, header, lowered))


INLINE_NAME_RE = r"(성명|이름)[" + WS[1:-1] + r"]*[: ]?[" + WS[1:-1] + r"]*([가-힣]{2,4})"


def inline_name(line_text: Column) -> Column:
    """The name in the first '성명: 홍길동' style match of a line; null when none."""
    return F.nullif(F.regexp_extract(line_text, INLINE_NAME_RE, 2), F.lit(""))
