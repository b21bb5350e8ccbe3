"""URL parsing and lexical features as Spark SQL expressions.

The expressions are kept as SQL text so that one definition serves both the
DataFrame jobs (through ``F.expr``) and the feature stage saved inside a
fitted model (an ``SQLTransformer``), so training and serving can never
compute features differently.

Parsing follows the splitting rules of Python's ``urllib.parse.urlparse``,
which the phishing model's features were defined with:

* leading characters up to U+0020 are dropped, and every tab, CR and LF;
* a leading ``[A-Za-z][A-Za-z0-9+.-]*:`` is the scheme, so ``a.com:8080/x``
  has scheme ``a.com`` and path ``8080/x``;
* after the scheme, ``//`` starts the network part, which runs to the next
  ``/``, ``?`` or ``#``; without it the host stays in the path;
* the path is cut at ``?`` or ``#``; for schemes that take parameters a
  trailing ``;params`` segment is dropped;
* the host is the network part after its last ``@``, without a port,
  lower-cased; a network part holding ``[`` without ``]`` (or the reverse)
  does not parse, and such a URL gets null parts and null features.

Digits and word characters are Unicode: a "special" character is anything
that is not a letter, a number or ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.text import WS_CHARS

# Schemes whose last path segment may carry ';params' (urllib.parse.uses_params).
USES_PARAMS = ["", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp", "rtsp", "rtsps", "rtspu",
               "sip", "sips", "mms", "sftp", "tel"]

# Model feature names, in the order the served model takes them.
FEATURES = ["url_length", "num_dots", "has_ip", "num_special_chars", "has_at_symbol", "path_length",
            "num_digits"]
# Feature order of the notebook preset: an https flag in fourth place.
NOTEBOOK_FEATURES = ["url_length", "num_dots", "has_ip", "has_https", "num_special_chars", "has_at_symbol",
                     "path_length", "num_digits"]

_LONG_URL = 75
_MANY_SPECIAL = 5


def _q(s: str) -> str:
    """A Spark SQL raw string literal."""
    if "'" in s:
        raise ValueError("pattern must not contain a quote")
    return f"r'{s}'"


def _chars(chars: str) -> str:
    """A Spark SQL string literal of ``chars``, each written as an escape."""
    return "'" + "".join(f"\\u{ord(c):04x}" for c in chars) + "'"


def _before(text: str, *marks: str) -> str:
    """``text`` up to the first of the single characters ``marks``; all of it when it holds none."""
    for mark in marks:
        text = f"substring_index({text}, '{mark}', 1)"
    return text


def parts_layers(u: str, p: str = "_u_") -> list[list[tuple[str, str]]]:
    """The URL parser as successive projections over URL expression ``u``.

    Each layer's expressions refer only to columns of earlier layers (named
    with prefix ``p``), so every piece is computed once per row and the
    generated code stays small. Plain string functions cut the URL; a regular
    expression, which costs many times as much, runs only on URLs that need
    it. The last layer holds ``{p}scheme``, ``{p}host``, ``{p}path`` and
    ``{p}valid``.
    """
    c, sr, after, netloc, rest, nl, path0, hostinfo, scheme0, valid = (
        f"{p}{n}" for n in ("clean", "sr", "after", "netloc", "rest", "nl", "path0", "hostinfo", "scheme0",
                            "ok"))
    params = ", ".join(f"'{x}'" for x in USES_PARAMS)
    return [
        [(c, f"replace(replace(replace(trim(LEADING {_chars(''.join(map(chr, range(0x21))))} FROM {u}), "
             f"{_chars('\t')}, ''), {_chars('\r')}, ''), {_chars('\n')}, '')")],
        [(sr, f"CASE WHEN startswith({c}, 'https://') THEN 'https' WHEN startswith({c}, 'http://') THEN 'http' "
              f"WHEN NOT contains({c}, ':') THEN '' "
              f"ELSE regexp_extract({c}, {_q('^([A-Za-z][A-Za-z0-9+.-]*):')}, 1) END")],
        [(after, f"CASE WHEN {sr} = '' THEN {c} ELSE substr({c}, length({sr}) + 2) END"),
         (scheme0, f"lower({sr})")],
        [(netloc, f"CASE WHEN startswith({after}, '//') THEN {_before(f'substr({after}, 3)', '/', '?', '#')} END")],
        [(rest, f"CASE WHEN {netloc} IS NULL THEN {after} ELSE substr({after}, length({netloc}) + 3) END"),
         (nl, f"coalesce({netloc}, '')")],
        [(path0, _before(rest, "?", "#")),
         (valid, f"({u} IS NOT NULL AND (contains({nl}, '[') = contains({nl}, ']')))"),
         (hostinfo, f"substring_index({nl}, '@', -1)")],
        [(f"{p}scheme", f"CASE WHEN {valid} THEN {scheme0} END"),
         (f"{p}path", f"CASE WHEN {valid} THEN (CASE WHEN contains({path0}, ';') AND {scheme0} IN ({params}) "
                      f"THEN regexp_replace({path0}, {_q(';[^/]*$')}, '') ELSE {path0} END) END"),
         (f"{p}host", f"CASE WHEN {valid} THEN lower(CASE WHEN contains({hostinfo}, '[') "
                      f"THEN regexp_extract({hostinfo}, {_q('\\[([^\\]]*)')}, 1) "
                      f"ELSE {_before(hostinfo, ':')} END) END"),
         (f"{p}valid", valid)],
    ]


def raw_feature_exprs(u: str, p: str = "_u_") -> dict[str, str]:
    """The seven raw lexical features, given the parsed columns of ``parts_layers(u, p)``."""
    feats = {
        "url_length": f"length({u})",
        "num_dots": f"(length({u}) - length(replace({u}, '.', '')))",
        "has_ip": f"CAST({u} RLIKE {_q('\\p{Nd}+\\.\\p{Nd}+\\.\\p{Nd}+\\.\\p{Nd}+')} AS INT)",
        "num_special_chars": f"regexp_count({u}, {_q('[^\\p{L}\\p{N}_]')})",
        "has_at_symbol": f"CAST(instr({u}, '@') > 0 AS INT)",
        "path_length": f"length({p}path)",
        "num_digits": f"regexp_count({u}, {_q('\\p{Nd}')})",
        "has_https": f"CAST({p}scheme = 'https' AS INT)",
    }
    return {k: f"CASE WHEN {p}valid THEN CAST({v} AS INT) END" for k, v in feats.items()}


def scaled_feature_exprs(col=lambda name: name) -> dict[str, str]:
    """The served model's scaling over raw feature columns; ``col`` names the raw column of a feature."""
    return {
        "url_length": f"CAST({col('url_length')} > {_LONG_URL} AS INT)",
        "num_dots": f"log1p({col('num_dots')})",
        "has_ip": col("has_ip"),
        "num_special_chars": f"CAST({col('num_special_chars')} > {_MANY_SPECIAL} AS INT)",
        "has_at_symbol": col("has_at_symbol"),
        "path_length": f"log1p({col('path_length')})",
        "num_digits": f"log1p({col('num_digits')})",
        "has_https": col("has_https"),
    }


def feature_layers(u: str, scaled: bool, names: list[str], p: str = "_u_") -> list[list[tuple[str, str]]]:
    """Layers that add the named features of URL expression ``u`` (raw, or scaled as the served model)."""
    raw = raw_feature_exprs(u, p)
    layers = parts_layers(u, p)
    if not scaled:
        return layers + [[(n, raw[n]) for n in names]]
    sc = scaled_feature_exprs(lambda n: f"{p}raw_{n}")
    return layers + [[(f"{p}raw_{n}", raw[n]) for n in names], [(n, sc[n]) for n in names]]


def layers_statement(layers: list[list[tuple[str, str]]], keep: list[str], source: str = "__THIS__") -> str:
    """One SELECT statement nesting the layers over ``source``; the output keeps ``*`` minus helpers."""
    inner = source
    for layer in layers:
        cols = ", ".join(f"{e} AS {n}" for n, e in layer)
        inner = f"(SELECT *, {cols} FROM {inner})"
    return f"SELECT {', '.join(keep)} FROM {inner}"


def normalize_url_sql(u: str) -> str:
    """Trimmed (Unicode whitespace), then without a leading lower-case http:// or https://."""
    return f"regexp_replace(btrim({u}, {_chars(WS_CHARS)}), {_q('^https?://')}, '')"


# ---- DataFrame forms -------------------------------------------------------

def _apply(df: DataFrame, layers: list[list[tuple[str, str]]], p: str) -> DataFrame:
    for layer in layers:
        df = df.withColumns({n: F.expr(e) for n, e in layer})
    return df


def _drop_helpers(df: DataFrame, p: str, keep: list[str]) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(p) and c not in keep])


def with_url_parts(df: DataFrame, url: str, p: str = "_u_") -> DataFrame:
    """``df`` plus ``{p}scheme``, ``{p}host``, ``{p}path`` and ``{p}valid`` of column ``url``."""
    out = _apply(df, parts_layers(f"`{url}`", p), p)
    return _drop_helpers(out, p, [f"{p}scheme", f"{p}host", f"{p}path", f"{p}valid"])


def with_features(df: DataFrame, url: str, scaled: bool, names: list[str] | None = None,
                  p: str = "_u_") -> DataFrame:
    """``df`` plus the named URL features (default: the seven model features) and ``{p}valid``."""
    names = names or FEATURES
    out = _apply(df, feature_layers(f"`{url}`", scaled, names, p), p)
    return _drop_helpers(out, p, [f"{p}valid"])


def with_normalized_url(df: DataFrame, url: str, out: str) -> DataFrame:
    return df.withColumn(out, F.expr(normalize_url_sql(f"`{url}`")))


def with_host(df: DataFrame, url: str, out: str = "host", p: str = "_h_") -> DataFrame:
    """``df`` plus the parsed, lower-cased host of column ``url`` (null when it does not parse)."""
    parsed = with_url_parts(df, url, p)
    return parsed.withColumnRenamed(f"{p}host", out).drop(f"{p}scheme", f"{p}path", f"{p}valid")
