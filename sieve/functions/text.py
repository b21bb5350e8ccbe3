"""Text clean-up as Column expressions.

Java regular expressions treat ``\\s`` as ASCII and Spark's ``trim`` strips
only spaces, so the Unicode whitespace set is spelled out here. It is the set
Python's ``str.isspace`` accepts, which is what the intake rules were written
against.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (Python's str.isspace set), as a Java character class.
WS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Zero-width characters deleted by normalisation: U+200B, U+200C, U+200D, U+FEFF, U+2060.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff\u2060"
# Dashes folded to '-': U+2010, U+2011, U+2012, U+2013, U+2014.
DASHES = "\u2010\u2011\u2012\u2013\u2014"


def normalize_text(c: Column) -> Column:
    """Delete zero-width characters, fold dashes to '-', collapse and trim whitespace."""
    folded = F.translate(c, DASHES + ZERO_WIDTH, "-" * len(DASHES))
    collapsed = F.regexp_replace(folded, WS + "+", " ")
    # Printable ASCII and Hangul with single spaces, which most texts are, only needs its ends trimmed.
    return F.trim(F.when(c.contains("  ") | c.rlike("[^ -~가-힣]"), collapsed).otherwise(c))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (no collapsing inside)."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """Null, empty or whitespace only."""
    return c.isNull() | (strip_ws(c) == "")


def py_str_double(c: Column) -> Column:
    """A double printed the way Python's ``str`` prints it; null prints as ``None``.

    Java and Python agree on the shortest round-trip digits; they differ only in
    notation: Java uses an exponent outside [1e-3, 1e7), Python outside [1e-4, 1e16).
    """
    # Where both languages write plain decimals, which most numbers are, Java's text is the result. The rest
    # stays out of the generated method, as Java only interprets methods that have grown too long.
    plain = (F.abs(c) >= 1e-3) & (F.abs(c) < 1e7)
    return F.when(plain, c.cast("string")).otherwise(F.transform(F.array(c), _py_str_other_double)[0])


def _py_str_other_double(c: Column) -> Column:
    s = c.cast("string")
    sci = r"^(-?[0-9.]+)E(-?[0-9]+)$"
    mantissa = F.regexp_replace(F.regexp_extract(s, sci, 1), r"\.0$", "")
    exponent = F.regexp_extract(s, sci, 2).try_cast("int")
    python_sci = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    positional = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
        r"\.$",
        ".0",
    )
    return (
        F.when(c.isNull(), F.lit("None"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(exponent.isNull(), s)
        .when((exponent < -4) | (exponent >= 16), python_sci)
        .otherwise(positional)
    )


def hash16(*parts: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over the parts joined by '||'."""
    return F.substring(F.sha2(F.concat_ws("||", *parts), 256), 1, 16)


def digits_only_ascii(c: Column) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(c, "[^0-9]", "")
