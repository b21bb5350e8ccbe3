"""Attributes derived from a person's fields, as Column expressions.

Resident registration numbers (RRN) are ``YYMMDD-GNNNNNN``; the 7th digit G
gives sex and century. Four decoding rules are offered because the intake
data holds raw, masked and malformed numbers and each report needs a
different tolerance:

``lenient``  hyphens removed, 7+ characters, digits at 1-2 and 7; odd 남, even 여;
             G in 1,2,5,6,9,0 → 1900s, in 3,4,7,8 → 2000s. Works on masked values.
``strict``   exactly 13 digits (optional hyphen after the 6th); 1,3 남 and 2,4 여,
             others null; the month is still read.
``digits``   non-digits removed, 7+ left; 1,3 남자 and 2,4 여자.
``masked``   only ``YYMMDD-G******``; 1,3 남 and 2,4 여, others all null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import WS, strip_ws

# Short region prefixes and the official province or city names they stand for.
REGION_NAMES = [
    ("서울", "서울특별시"), ("부산", "부산광역시"), ("대구", "대구광역시"), ("인천", "인천광역시"),
    ("광주", "광주광역시"), ("대전", "대전광역시"), ("울산", "울산광역시"), ("세종", "세종특별자치시"),
    ("경기", "경기도"), ("강원", None), ("충북", "충청북도"), ("충남", "충청남도"), ("전북", None),
    ("전남", "전라남도"), ("경북", "경상북도"), ("경남", "경상남도"), ("제주", "제주특별자치도"),
]
# Prefixes whose name depends on whether the token says 특별 (special self-governing province).
SPECIAL_PROVINCES = {"강원": ("강원특별자치도", "강원도"), "전북": ("전북특별자치도", "전라북도")}

# Driver licence region codes (the two leading digits).
DL_REGIONS = [("11", "서울"), ("12", "부산"), ("13", "경기"), ("14", "강원"), ("15", "충북"), ("16", "충남"),
              ("17", "전북"), ("18", "전남"), ("19", "경북"), ("20", "경남"), ("21", "제주")]
DL_REGION_DEFAULT = "기타"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def decode_rrn(rrn: Column, rule: str = "lenient") -> dict[str, Column]:
    """``gender``, ``year`` and ``month`` of an RRN under one rule; nulls when unmet."""
    null_s = F.lit(None).cast("string")
    if rule == "lenient":
        s = strip_ws(F.regexp_replace(rrn, "-", ""))
        ok = F.substring(s, 7, 1).rlike("^[0-9]$")
        dated = ok & s.rlike("^[0-9]{2}")
        g = _int(F.substring(s, 7, 1))
        yy = _int(F.substring(s, 1, 2))
        gender = F.when(ok, F.when(g % 2 == 1, "남").otherwise("여"))
        century = F.when(g.isin(1, 2, 5, 6, 9, 0), 1900).when(g.isin(3, 4, 7, 8), 2000)
        year = F.when(dated, century + yy)
        month = F.when(dated, F.substring(s, 3, 2))
        return {"gender": gender, "year": year, "month": month}
    if rule == "strict":
        s = strip_ws(F.coalesce(rrn, F.lit("")))
        ok = s.rlike("^[0-9]{6}-?[0-9]{7}$")
        digits = F.regexp_replace(s, "-", "")
        g = _int(F.substring(digits, 7, 1))
        yy = _int(F.substring(digits, 1, 2))
        gender = F.when(ok, F.when(g.isin(1, 3), "남").when(g.isin(2, 4), "여"))
        year = F.when(ok, F.when(g.isin(1, 2), 1900 + yy).when(g.isin(3, 4), 2000 + yy))
        month = F.when(ok, F.substring(digits, 3, 2)).otherwise(null_s)
        return {"gender": gender, "year": year, "month": month}
    if rule == "digits":
        digits = F.regexp_replace(rrn, "[^0-9]", "")
        ok = F.length(digits) >= 7
        g = _int(F.substring(digits, 7, 1))
        yy = _int(F.substring(digits, 1, 2))
        gender = F.when(ok, F.when(g.isin(1, 3), "남자").when(g.isin(2, 4), "여자"))
        year = F.when(ok, F.when(g.isin(1, 2), 1900 + yy).when(g.isin(3, 4), 2000 + yy))
        month = F.when(ok & g.isin(1, 2, 3, 4), F.substring(digits, 3, 2))
        return {"gender": gender, "year": year, "month": month}
    if rule == "masked":
        s = strip_ws(F.coalesce(rrn, F.lit("")))
        ok = s.rlike(r"^[0-9]{6}-?[1-4]\*{6}$")
        digits = F.regexp_replace(s, "-", "")
        g = _int(F.substring(digits, 7, 1))
        yy = _int(F.substring(digits, 1, 2))
        gender = F.when(ok, F.when(g.isin(1, 3), "남").otherwise("여"))
        year = F.when(ok, F.when(g.isin(1, 2), 1900 + yy).otherwise(2000 + yy))
        month = F.when(ok, F.substring(digits, 3, 2))
        return {"gender": gender, "year": year, "month": month}
    raise ValueError(f"unknown RRN rule {rule!r}")


def age(birth_year: Column, as_of_year: int) -> Column:
    """Age in whole years at ``as_of_year``."""
    return F.lit(as_of_year) - birth_year


def age_band(age_years: Column, clamp: bool = False) -> Column:
    """Decade label such as ``30s``.

    With ``clamp`` (the lenient rule), ages below 0 count as 0 and 100 or more
    give ``100s+``. Without it the decade is taken as is. Unknown age gives null.
    """
    a = F.greatest(age_years, F.lit(0)) if clamp else age_years
    band = (F.floor(a / 10) * 10).cast("bigint")
    label = F.concat(band.cast("string"), F.lit("s"))
    if clamp:
        label = F.when(band >= 100, F.lit("100s+")).otherwise(label)
    return F.when(age_years.isNotNull(), label)


def first_token(text: Column) -> Column:
    """First whitespace-separated token of the trimmed text; null when there is none."""
    return F.nullif(F.regexp_extract(strip_ws(text), f"^[^{WS[1:-1]}]+", 0), F.lit(""))


def region(address: Column) -> Column:
    """Official province or city name from the address's first token; else the token."""
    tok = first_token(address)
    out = tok
    for prefix, name in reversed(REGION_NAMES):
        if name is None:
            special, plain = SPECIAL_PROVINCES[prefix]
            name_col = F.when(tok.contains("특별"), F.lit(special)).otherwise(F.lit(plain))
        else:
            name_col = F.lit(name)
        out = F.when(tok.startswith(prefix), name_col).otherwise(out)
    return out


def dl_code(driver_license: Column) -> Column:
    """The two leading ASCII digits of a licence number when a '-' follows them."""
    return F.nullif(F.regexp_extract(driver_license, "^([0-9]{2})-", 1), F.lit(""))


def dl_region_name(code: Column, default: str = DL_REGION_DEFAULT) -> Column:
    """Issuing region of a licence code 11-21, else ``default``."""
    mapping = F.create_map(*[F.lit(x) for pair in DL_REGIONS for x in pair])
    return F.coalesce(F.try_element_at(mapping, code), F.lit(default))


def email_domain(email: Column) -> Column:
    """Text after the first '@', case kept; null when empty or absent."""
    return F.nullif(F.regexp_extract(email, "@(.+)$", 1), F.lit(""))

