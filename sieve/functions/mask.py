"""Masks for the eight personal-data types, as Column expressions.

A mask applies to the whole cell text, not only to the part a detector
matched. The masks are partial by design: short emails and phone numbers
stay readable and an address is readable up to its district. They reduce
exposure; they are not anonymisation.

Null and empty text pass through every mask unchanged.
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import WS, strip_ws

# Decimal digits, used by the exact shapes (13-digit RRN, 16-digit card, ...).
DIGIT = r"\p{Nd}"
_SEP = f"[-{WS[1:-1]}]?"


@functools.lru_cache(maxsize=None)
def _counted_digit_ranges() -> str:
    """Characters that count as digits when masks keep or star digits one by one.

    These are decimal digits plus the other digit characters (superscripts,
    subscripts, circled digits ...), derived from the Unicode data Python
    ships, as Java-regex class ranges.
    """
    extra = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isdigit() and not chr(cp).isdecimal()]
    ranges, start, prev = [], None, None
    for cp in extra:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            ranges.append((start, prev))
            start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    return "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)


def counted_digit() -> str:
    return f"[\\p{{Nd}}{_counted_digit_ranges()}]"


def not_counted_digit() -> str:
    return f"[^\\p{{Nd}}{_counted_digit_ranges()}]"


def _passthrough(c: Column, masked: Column) -> Column:
    return F.when(c.isNull() | (c == ""), c).otherwise(masked)


def mask_keep_prefix(c: Column, keep: int, mask_char: str = "*") -> Column:
    """Keep the first ``keep`` characters and star the rest."""
    n = F.length(c)
    return F.when(n <= keep, c).otherwise(
        F.concat(F.left(c, F.lit(keep)), F.repeat(F.lit(mask_char), n - keep))
    )


def mask_digits_keep_last(c: Column, last_keep: int, mask_char: str = "*") -> Column:
    """Star every digit except the last ``last_keep``; other characters stay."""
    d, nd = counted_digit(), not_counted_digit()
    return F.regexp_replace(c, f"{d}(?=(?:{nd}*{d}){{{last_keep}}})", mask_char)


def mask_digits_keep_first(c: Column, first_keep: int, mask_char: str = "*") -> Column:
    """Keep the first ``first_keep`` digits and star the digits after them."""
    d, nd = counted_digit(), not_counted_digit()
    prefix = F.regexp_extract(c, f"^(?:{nd}*{d}){{0,{first_keep}}}", 0)
    rest = c.substr(F.length(prefix) + 1, F.length(c) + 1)
    return F.concat(prefix, F.regexp_replace(rest, d, mask_char))


def mask_name(c: Column) -> Column:
    """홍길동 → 홍*동, 이준 → 이*; one character stays."""
    t = strip_ws(c)
    n = F.length(t)
    masked = (
        F.when(n <= 1, t)
        .when(n == 2, F.concat(F.left(t, F.lit(1)), F.lit("*")))
        .otherwise(F.concat(F.left(t, F.lit(1)), F.repeat(F.lit("*"), n - 2), F.right(t, F.lit(1))))
    )
    return _passthrough(c, masked)


def mask_passport(c: Column) -> Column:
    """Keep the first 5 characters: M12345678 → M1234****."""
    return _passthrough(c, mask_keep_prefix(strip_ws(c), 5))


def mask_driver_license(c: Column) -> Column:
    """12-34-567890-12 → 12-34-5*****-**; other shapes keep their last 3 digits."""
    t = strip_ws(c)
    exact = f"^({DIGIT}{{2}})-({DIGIT}{{2}})-({DIGIT}){DIGIT}{{5}}-{DIGIT}{{2}}$"
    masked = F.when(t.rlike(exact), F.regexp_replace(t, exact, "$1-$2-$3*****-**")).otherwise(
        mask_digits_keep_last(t, 3)
    )
    return _passthrough(c, masked)


def mask_rrn(c: Column) -> Column:
    """13 digits → 900101-1******; other shapes keep their first 7 digits."""
    t = strip_ws(c)
    exact = f"^({DIGIT}{{6}})-?({DIGIT}){DIGIT}{{6}}$"
    masked = F.when(t.rlike(exact), F.regexp_replace(t, exact, "$1-$2******")).otherwise(
        mask_digits_keep_first(t, 7)
    )
    return _passthrough(c, masked)


#: An address up to its second word that ends in 시, 군 or 구, else up to its first; words stand one space apart.
DISTRICT_RE = r"(?s)^.*?[시군구](?= |\z)(?:.*?[시군구](?= |\z))?"


def _mask_after_district(seg: Column) -> Column:
    shown = F.length(F.regexp_extract(seg, DISTRICT_RE, 0))
    rest = F.regexp_replace(seg.substr(shown + 1, F.length(seg)), f"[\\p{{Nd}}{_counted_digit_ranges()}가-힣]", "*")
    return F.when(shown == 0, seg).otherwise(F.concat(F.left(seg, shown), rest))


def mask_address(c: Column) -> Column:
    """Per ',', ';' or '/' segment, star digits and Hangul after the district token."""
    parts = F.split(c, "(?<=[,;/])|(?=[,;/])")
    # In two steps, so that each segment's spaces are tidied once; a separator has no district and stays.
    tidy = F.transform(parts, lambda p: F.regexp_replace(strip_ws(p), WS + "+", " "))
    masked = F.transform(tidy, _mask_after_district)
    return _passthrough(c, F.array_join(masked, ""))


def mask_email(c: Column) -> Column:
    """Keep 2 characters before the first '@' and everything after it."""
    t = strip_ws(c)
    at = F.instr(t, "@")
    local = F.substring_index(t, "@", 1)
    domain = t.substr(at + 1, F.length(t) + 1)
    masked = F.when(at == 0, t).otherwise(F.concat(mask_keep_prefix(local, 2), F.lit("@"), domain))
    return _passthrough(c, masked)


def mask_phone(c: Column) -> Column:
    """Keep the first 3 and last 4 digits and every separator; 7 digits or fewer stay."""
    d, nd = counted_digit(), not_counted_digit()
    n_digits = F.length(F.regexp_replace(c, nd, ""))
    prefix = F.regexp_extract(c, f"^(?:{nd}*{d}){{3}}", 0)
    rest = c.substr(F.length(prefix) + 1, F.length(c) + 1)
    masked = F.when(n_digits <= 7, c).otherwise(F.concat(prefix, mask_digits_keep_last(rest, 4)))
    return _passthrough(c, masked)


def mask_card(c: Column) -> Column:
    """16 digits → 4111-11**-****-*111; 15 → 3782-82****-**005; else keep the last 3 digits."""
    t = strip_ws(c)
    d = DIGIT
    sixteen = f"^({d}{{4}}){_SEP}({d}{{2}}){d}{{2}}{_SEP}{d}{{4}}{_SEP}{d}({d}{{3}})$"
    fifteen = f"^({d}{{4}}){_SEP}({d}{{2}}){d}{{4}}{_SEP}{d}{{2}}({d}{{3}})$"
    masked = (
        F.when(t.rlike(sixteen), F.regexp_replace(t, sixteen, "$1-$2**-****-*$3"))
        .when(t.rlike(fifteen), F.regexp_replace(t, fifteen, "$1-$2****-**$3"))
        .otherwise(mask_digits_keep_last(t, 3))
    )
    return _passthrough(c, masked)


MASKS = {
    "name": mask_name,
    "passport": mask_passport,
    "driver_license": mask_driver_license,
    "rrn": mask_rrn,
    "address": mask_address,
    "email": mask_email,
    "phone": mask_phone,
    "card": mask_card,
}


def mask_by_type(pii_type: Column, text: Column, masks: dict | None = None) -> Column:
    """Mask ``text`` by its lower-cased type; an unknown type leaves it unchanged.

    ``masks`` may add or replace maskers (name → Column function).
    """
    table = dict(MASKS)
    if masks:
        table.update(masks)
    t = F.lower(pii_type)
    out = text
    for name, fn in reversed(list(table.items())):
        out = F.when(t == name, fn(text)).otherwise(out)
    return out


def parse_types(spec: str | list[str] | None) -> list[str]:
    """'all', '*' or None → every type; else the known names in a comma list, none if it is empty."""
    if spec is None:
        return list(MASKS)
    items = spec.split(",") if isinstance(spec, str) else list(spec)
    items = [s.strip().lower() for s in items if s and s.strip()]
    if any(s in ("all", "*") for s in items):
        return list(MASKS)
    return [s for s in MASKS if s in items]
