"""Secrets in text: known credential formats, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_CAPITAL = re.compile(r"(?<![A-Z])[A-Z](?=[a-z]{2})")  # the first letter of a capitalised word

# Encodings by the characters they use: the pattern of a whole string, and the number of symbols.
_ENCODINGS = (
    (re.compile(r"[0-9]+"), 10), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16), (re.compile(r"[a-z]+|[A-Z]+"), 26),
    (re.compile(r"[A-Z2-7]+"), 32), (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 36), (re.compile(r"[A-Za-z]+"), 52),
    (re.compile(r"[0-9A-Za-z]+"), 62), (re.compile(r".+"), 64),
)
_REPEAT = 0.066  # chance that two letters of ordinary prose are equal
_SWITCH = 0.12  # chance that the parts of ordinary names and paths change between lower case, upper case and digits


def _poisson_below(count: int, mean: float) -> float:
    """Chance of `count` or fewer events, added up from `count` downwards so that large means do not underflow."""
    left, term, total = count, 1.0, 1.0
    while left and term > 1e-9 * total:
        term *= left / mean
        total += term
        left -= 1
    return min(total * math.exp(count * math.log(mean) - mean - math.lgamma(count + 1)), 1.0)


def _normal_above(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> float:
    """The chance that ordinary text looks as random as `token`; 1 if the token is no random string either.

    The symbols of the encoding should be equally frequent (chi-squared), their classes should change as often as
    by chance (runs), and neighbours should not correlate. Names and links put signs between their parts and capitals
    at the start of words, so neither counts as a change of class. Chi-squared grows with the number of equal pairs, which
    is what is counted here, as the usual approximation fails on short strings.
    """
    n = len(token)
    size = next(size for pattern, size in _ENCODINGS if pattern.fullmatch(token))
    counts = [token.count(c) for c in set(token)]
    equal, pairs = sum(c * (c - 1) // 2 for c in counts), n * (n - 1) / 2
    if _normal_above((equal - 0.5 - pairs / size) / math.sqrt(pairs / size)) < 1e-4:
        return 1.0
    uneven = _poisson_below(equal, pairs * max(_REPEAT, 1.2 / size))

    words = _CAPITAL.sub(lambda m: m.group().lower(), token)
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in words]
    steps = [a != b for a, b in zip(kinds, kinds[1:]) if "-" not in (a, b)]
    spread = math.sqrt(len(steps) * _SWITCH * (1 - _SWITCH))
    steady = _normal_above((sum(steps) - 0.5 - len(steps) * _SWITCH) / spread) if steps else 1.0

    values = [ord(c) for c in token]
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values) or 1.0
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power
    if abs(serial) * math.sqrt(n) > 3.9:
        return 1.0
    both = max(uneven * steady, 1e-300)
    return both * (1 - math.log(both))


def random_spans(text: str, rate: float = 0.001) -> list[tuple[int, int]]:
    """Strings of 20 or more characters that are random, with at most a share `rate` of false finds expected.

    Benjamini and Hochberg's procedure over the strings of the text; longer strings, which the tests judge better,
    get a larger part of the error allowed.
    """
    tokens = [(m.start(), m.end(), randomness(m.group())) for m in _TOKEN.finditer(text)]
    total = sum(end - start for start, end, _ in tokens)
    ranked = sorted((p * total / (len(tokens) * (end - start)), start, end) for start, end, p in tokens)
    passed = max((i for i, (p, _, _) in enumerate(ranked, 1) if p <= rate * i / len(ranked)), default=0)
    return [(start, end) for _, start, end in ranked[:passed]]


def _covered(start: int, end: int, known: list[tuple[int, int, int]]) -> bool:
    """Whether the spans of `known` (start, kind, end), sorted, together leave nothing of start to end open."""
    for first, _, last in known:
        if first <= start < last:
            start = last
    return start >= end


def find_secrets(text: str, rate: float = 0.001) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, in code points, by start and then by the order of `KINDS`.

    A random string that known formats cover only in part is found as well, so spans can overlap.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(found)
    found += [(a, 3, b) for a, b in random_spans(text, rate) if not _covered(a, b, known)]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def secret_spans(docs: DataFrame, rate: float = 0.001) -> DataFrame:
    """`docs` with all columns and `secrets`, an array of (start, end, kind) from `find_secrets` on the whole text.

    Null and empty texts have no secrets; repeated rows are all returned. A column `secrets` is replaced.
    """

    @F.pandas_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t or "", rate)] for t in texts], dtype=object)

    return docs.withColumn("secrets", search("text"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rate: float = 0.001) -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; other rows and columns stay, `n_chars` is kept right."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t and _masked(t, mask, rate) for t in texts], dtype=object)

    rows = docs.withColumn("text", masked("text"))
    if "n_chars" not in docs.columns:
        return rows
    return rows.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def _masked(text: str, mask: str, rate: float) -> str:
    parts, done = [], 0
    for start, end, _ in find_secrets(text, rate):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
