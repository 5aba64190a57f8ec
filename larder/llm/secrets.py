"""Secrets: known formats, and strings too random for ordinary text.

Passwords and tokens that are assigned to a name, access keys and long hexadecimal strings always
count. Every other long run of key characters takes a battery of randomness tests for the encoding
that its characters suggest: whether it uses the alphabet evenly (chi-squared), whether it changes
between the alphabet's halves as often as chance would (runs), and whether a character tells the
next (serial correlation). Their p-values are combined into one score, near 1 for random strings.

Ordinary text of the same length takes the same tests: every document as a whole, without its white
space and long runs, cut into windows of each length. That gives the rate of false alarms at every score,
and the Benjamini-Hochberg rule the score from which few of the strings found are ordinary. Short strings
need a higher score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import small_batches, stored, utf8

KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
MIN_CHARS = {"assign": 8, "access": 16, "hex": 32}

# Shortest string and window of each length class that is tested.
LENGTHS = (16, 20, 24, 32, 48, 64, 128)
FALSE_PERCENT = 5
SCORE_STEPS = 200
# Characters of ordinary text tested at once, which bounds the memory that a long text takes.
WINDOW_CHARS = 1 << 16
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_NOT_KEY = re.compile(r"[^A-Za-z0-9+/_-]+")

# Alphabets in order: hexadecimal, one case with digits, both cases with digits and symbols.
_BINS = 7
_ALPHABETS = ("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
_PLACE = np.zeros((3, 256))
for _row, _alphabet in enumerate(_ALPHABETS):
    for _k, _letter in enumerate(_alphabet):
        _PLACE[_row, ord(_letter)] = (_k + 0.5) / len(_alphabet)
_PLACE[:2, 65:91] = _PLACE[:2, 97:123]
_PLACE[2, [ord("-"), ord("_")]] = _PLACE[2, [ord("+"), ord("/")]]
_EXPECTED = np.array([np.bincount(((np.arange(len(a)) + 0.5) / len(a) * _BINS).astype(int), minlength=_BINS) / len(a)
                      for a in _ALPHABETS])
# What a character shows about the encoding: digit, a-f, other lower case, A-F, other upper case, symbol.
_SHOWS = np.zeros(256, np.uint8)
_SHOWS[48:58], _SHOWS[97:103], _SHOWS[103:123], _SHOWS[65:71], _SHOWS[71:91] = 1, 2, 4, 8, 16
_SHOWS[list(b"+/-_")] = 32

_SPAN = pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
_TESTED = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length", pa.int32()), ("score", pa.int32())])
_WINDOWS = pa.struct([("length", pa.int32()), ("score", pa.int32()), ("n", pa.int64())])
FOUND = ("doc_id long, base array<struct<start: int, order: int, end: int, kind: string>>, "
         "tested array<struct<start: int, end: int, length: int, score: int>>, "
         "windows array<struct<length: int, score: int>>")
# The same, with equal windows in one entry and their number, as whole texts have many.
COUNTED = FOUND.removesuffix(">>") + ", n: bigint>>"


def _both_tails(z: np.ndarray) -> np.ndarray:
    return np.array(list(map(math.erfc, (np.abs(z) / math.sqrt(2)).tolist())))


def randomness(strings: list[bytes]) -> np.ndarray:
    """A score from 0 to 1 for strings of key characters: evenly spread for random ones, near 0 for text."""
    if not strings:
        return np.zeros(0)
    data = np.frombuffer(b"".join(strings), np.uint8)
    n = np.array([len(s) for s in strings])
    starts = np.cumsum(n) - n
    owner = np.repeat(np.arange(len(n)), n)
    shows = np.bitwise_or.reduceat(_SHOWS[data], starts)
    one_case = (shows & 32 == 0) & ((shows & 6 == 0) | (shows & 24 == 0))
    encoding = np.where(one_case, np.where(shows & 20 == 0, 0, 1), 2)
    place = _PLACE.ravel()[np.repeat(encoding * 256, n) + data]

    expected = _EXPECTED[encoding] * n[:, None]
    seen = np.bincount(owner * _BINS + (place * _BINS).astype(np.int64), minlength=_BINS * len(n)).reshape(-1, _BINS)
    half = ((seen - expected) ** 2 / expected).sum(axis=1) / 2
    uniform = np.exp(-half) * (1 + half + half ** 2 / 2)

    upper = place >= 0.5
    changes = np.zeros(len(data), np.int64)
    changes[1:] = upper[1:] != upper[:-1]
    changes[starts] = 0
    runs = 1 + np.add.reduceat(changes, starts)
    high = np.add.reduceat(upper, starts, dtype=np.int64)
    product = 2 * high * (n - high)
    spread = np.sqrt(np.maximum(product * (product - n), 1e-9) / (n ** 2 * np.maximum(n - 1, 1)))
    in_runs = np.where(product > n, _both_tails((runs - product / n - 1) / spread), 2.0 ** (1 - np.minimum(n, 60)))

    away = place - np.repeat(np.add.reduceat(place, starts) / n, n)
    squares = np.add.reduceat(away * away, starts)
    pairs = np.zeros(len(data))
    pairs[1:] = away[1:] * away[:-1]
    pairs[starts] = 0
    together = np.add.reduceat(pairs, starts)
    serial = _both_tails((together / np.maximum(squares, 1e-12) + 1 / n) * np.sqrt(n))

    x = -np.log(np.maximum(np.stack([uniform, in_runs, serial]), 1e-100)).sum(axis=0)
    return np.exp(-x) * (1 + x + x ** 2 / 2)


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, kind) of the known formats, leftmost first and without overlap in a kind."""
    return sorted((m.start(), order, m.end(), kind) for order, kind in enumerate(PATTERNS)
                  for m in PATTERNS[kind].finditer(text) if len(m[1]) >= MIN_CHARS[kind])


def _length_class(n: int) -> int:
    return max(length for length in LENGTHS if length <= n)


def _steps(strings: list[bytes]) -> np.ndarray:
    return (randomness(strings) * SCORE_STEPS).astype(int)


def _window_counts(texts: list[str]) -> list[tuple[int, int, int]]:
    """(length, score, number) of all windows that the ordinary text in ``texts`` fills, end to end."""
    plain = [_NOT_KEY.sub("", _RUN.sub("", text)).lower().encode() for text in texts]
    found = []
    for n in LENGTHS:
        windows = (text[at:at + n] for text in plain for at in range(0, len(text) - n + 1, n))
        counts = np.zeros(SCORE_STEPS + 1, np.int64)
        while some := list(islice(windows, WINDOW_CHARS // n)):
            counts += np.bincount(_steps(some), minlength=len(counts))
        found += [(n, int(score), int(counts[score])) for score in np.flatnonzero(counts)]
    return found


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.decode() for text in utf8(batch)]
        base = [known_secrets(text) for text in texts]
        runs = [(k, m) for k, text in enumerate(texts) for m in _RUN.finditer(text)
                if not m[0].isdigit() and not any(s[0] < m.end() and m.start() < s[2] for s in base[k])]
        tested: list[list[tuple]] = [[] for _ in texts]
        for (k, m), score in zip(runs, _steps([m[0].encode() for _, m in runs]).tolist(), strict=True):
            tested[k].append((m.start(), m.end(), _length_class(len(m[0])), score))
        # The windows of all the batch's texts are counted together, on its first row.
        windows = [_window_counts(texts), *([] for _ in texts[1:])] if texts else []
        columns = [_structs(rows, kind) for rows, kind in ((base, _SPAN), (tested, _TESTED), (windows, _WINDOWS))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "base", "tested", "windows"])


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    flat = list(zip(*(value for own in rows for value in own), strict=True)) or [[]] * kind.num_fields
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, kind, strict=True)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def score_limits(scanned: DataFrame, false_percent: int = FALSE_PERCENT) -> dict[int, int]:
    """The score from which strings of each length class count as random; classes without one are left out.

    ``scanned`` has the columns of ``FOUND`` or ``COUNTED``. Counts by class and score are all that reaches
    the driver, a table of fixed size.
    """
    def scores(column: str, n: F.Column) -> DataFrame:
        return scanned.select(F.explode(column).alias("s")).groupBy("s.length", "s.score").agg(F.sum(n).alias("n"))

    times = F.col("s.n") if "n" in scanned.schema["windows"].dataType.elementType.names else F.lit(1)
    counts = {c: {(r.length, r.score): r.n for r in scores(c, n).collect()}
              for c, n in (("tested", F.lit(1)), ("windows", times))}
    limits = {}
    for length in LENGTHS:
        tested, ordinary = (np.array([found.get((length, s), 0) for s in range(SCORE_STEPS + 1)])[::-1].cumsum()[::-1]
                            for found in (counts["tested"], counts["windows"]))
        false = tested[0] * (ordinary + 1) / (ordinary[0] + 1)
        enough = np.flatnonzero((tested > 0) & (100 * false <= false_percent * tested))
        if len(enough):
            limits[length] = int(enough[0])
    return limits


def secrets(docs: DataFrame, false_percent: int = FALSE_PERCENT) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` of every row: arrays of (start, kind number, end, kind), in order.

    ``base`` has the known formats and ``found`` also the random strings. Places count code points.
    A null or empty text has none, and repeated rows are each searched.
    """
    small_batches(docs.sparkSession)
    scanned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, COUNTED), "tested-strings")
    limits = score_limits(scanned, false_percent)

    def is_random(s: F.Column) -> F.Column:
        verdict = F.lit(False)
        for length, limit in limits.items():
            verdict = verdict | ((s["length"] == length) & (s["score"] >= limit))
        return verdict

    order = KINDS.index("random")
    random = F.transform(F.filter("tested", is_random), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit("random").alias("kind")))
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("found"))
