"""Source divergence audit: which sources of a language use its words unlike the others.

Terms are counted in numpy after packing by length: up to 8 bytes become one 64-bit word, up to
16 two, and both are radix-sorted and counted by runs. Longer terms go to buckets by length, each
sorted as bytes. Texts keep their order within a run, so its texts can be counted too.

Each language keeps the terms that enough of its documents hold. Every source's shares of these
terms, smoothed and in billionths, are compared with those of each other source and with those of
the whole language. All shares are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import small_batches, stored, utf8

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Texts counted at once, and sums of differences that a task holds before it passes them on.
COUNT_BYTES, HELD_SUMS = 1 << 23, 1 << 20

_IS_TERM = np.zeros(256, bool)
_IS_TERM[65:91] = _IS_TERM[97:123] = _IS_TERM[128:] = True

COUNTS = "lang string, source string, term binary, n long, documents long"
DIFFERENCES = "lang string, source string, part string, item string, value long"


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by unsigned ``keys``, the last one first of all; ties stay in order."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> np.array(shift, key.dtype)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, skip: int) -> np.ndarray:
    """Each term's up to 8 bytes from ``skip`` on as a number, with zeros after its end."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[starts + skip]
    unused = (8 * (8 - np.minimum(lengths - skip, 8))).astype(np.uint64)
    return eight.view(">u8").ravel().astype(np.uint64) >> unused << unused


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[at].tobytes())])


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Group, term, occurrences and texts of every distinct term of each group, by length bucket.

    ``groups`` has a number below 65,536 for each text.
    """
    data = np.frombuffer(b" ".join(texts).lower() + bytes(16), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IS_TERM[data]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owners = np.searchsorted(text_ends, starts, "right")
    buckets = np.where(lengths <= 8, 3, np.ceil(np.log2(np.maximum(lengths, 1)))).astype(np.int64)
    for bucket in np.unique(buckets):
        own = buckets == bucket
        start, length, owner = starts[own], lengths[own], owners[own]
        group = groups[owner].astype(np.uint16)
        if bucket <= 4:
            words = [_packed(data, start, length, skip) for skip in range(0, 1 << bucket, 8)]
            keys = [*reversed(words), group]
        else:
            terms = np.array([data[a:a + n].tobytes() for a, n in zip(start, length, strict=True)])
            keys = [np.unique(terms, return_inverse=True)[1].astype(np.uint64), group]
        order = radix_order(keys)
        differs = np.zeros(len(order), bool)
        differs[0] = True
        for key in keys:
            differs[1:] |= np.diff(key[order]) != 0
        first_in_text = differs | (np.diff(owner[order], prepend=-1) != 0)
        runs = np.flatnonzero(differs)
        firsts = order[runs]
        yield (group[firsts], _slices(data, start[firsts], length[firsts]),
               np.diff(runs, append=len(order)), np.add.reduceat(first_in_text.astype(np.int64), runs))


def _group_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``COUNTS`` of some texts at a time, and an empty term that counts each group's documents."""
    for batch in batches:
        step = max(1, int(batch.num_rows * COUNT_BYTES / max(COUNT_BYTES, batch.nbytes)))
        for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
            pairs = list(zip(*(part.column(c).to_pylist() for c in ("lang", "source")), strict=True))
            numbers = {pair: k for k, pair in enumerate(dict.fromkeys(pairs))}
            groups = np.array([numbers[pair] for pair in pairs])
            found = [(np.arange(len(numbers)), pa.array([b""] * len(numbers), pa.binary()),
                      np.zeros(len(numbers), np.int64), np.bincount(groups)), *count_terms(utf8(part), groups)]
            names = [pa.array([pair[k] for pair in numbers], pa.string()) for k in (0, 1)]
            for group, terms, n, documents in found:
                yield pa.RecordBatch.from_arrays(
                    [*(name.take(pa.array(group)) for name in names), terms, pa.array(n, pa.int64()),
                     pa.array(documents, pa.int64())], names=["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``n`` and ``counts`` (source and n) of every term that a language keeps.

    Each language also has an empty term, whose ``counts`` name all its sources with 0.
    """
    small_batches(docs.sparkSession)
    known = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (known.mapInArrow(_group_counts, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "n")).alias("counts"))
            .where((F.col("documents") >= min_documents) | (F.length("term") == 0)).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + smoothing) / total), in two steps of long division that can't overflow."""
    high, rest = np.divmod((counts + SMOOTHING) * 10 ** 5, totals)
    return 1 + high * 10 ** 4 + rest * 10 ** 4 // totals


def _differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``DIFFERENCES`` by kept term, and sums over terms for each pair of sources."""
    sums: dict[tuple[str, str], tuple[list[str], np.ndarray]] = {}

    def rows(columns: list) -> pa.RecordBatch:
        types = [pa.string()] * 4 + [pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=[c.split()[0] for c in DIFFERENCES.split(", ")])

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (names, values) in sums.items():
            others = [k for k, name in enumerate(names) if name != source]
            n = len(others)
            yield rows([[lang] * n, [source] * n, ["pair"] * n, [names[k] for k in others], values[others]])
        sums.clear()

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            own = batch.filter(pa.array(langs == lang))
            sources = own.column("sources")[0].as_py()
            names, totals = [s["source"] for s in sources], np.array([s["total"] for s in sources])
            place = {name: k for k, name in enumerate(names)}
            terms, held = own.column("term").to_pylist(), own.column("counts")
            counts = np.zeros((len(terms), len(names)), np.int64)
            flat = held.flatten()
            counts[np.repeat(np.arange(len(terms)), held.value_lengths().to_numpy()),
                   [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
            is_term = np.array([len(t) > 0 for t in terms])
            by_source = shares(counts, np.maximum(totals, 1)) * is_term[:, None]
            whole = shares(own.column("n").to_numpy(), np.maximum(own.column("lang_total").to_numpy(), 1))
            above = by_source - whole[:, None]
            at, by = np.nonzero((counts > 0) & (above > 0))
            yield rows([[lang] * len(at), [names[k] for k in by], ["term"] * len(at),
                        [terms[k].decode() for k in at], above[at, by]])
            for k, name in enumerate(names):
                before = sums.get((lang, name), (names, 0))[1]
                sums[lang, name] = names, before + np.abs(by_source - by_source[:, k:k + 1]).sum(axis=0)
                if len(sums) * len(names) > HELD_SUMS:
                    yield from passed_on()
    yield from passed_on()


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source as ``item``, and the sum of the differences of their
    shares over the language's kept terms. Part ``term`` has the ``top_terms`` terms whose share
    exceeds the language's most. Values are in billionths, greatest first; ties go by ``item``.

    A null language, source or text is an empty one. Sources without kept terms differ from
    others by smoothed shares only, and by 0 in a language without kept terms. Repeated rows each
    count. An empty table gives no rows.
    """
    terms = stored(term_counts(docs, min_documents), "source-terms")
    kept = terms.groupBy("lang").agg(F.count_if(F.length("term") > 0).alias("terms"), F.sum("n").alias("lang_n"))
    smoothed = SMOOTHING * F.col("terms")
    totals = stored(terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
              .join(kept, "lang")
              .groupBy("lang", (F.col("lang_n") + smoothed).alias("lang_total"))
              .agg(F.sort_array(F.collect_list(F.struct("source", (F.col("n") + smoothed).alias("total")))).alias("sources")), "source-totals")
    found = stored(terms.join(totals, "lang").select("lang", "term", "n", "counts", "lang_total", "sources")
                   .mapInArrow(_differences, DIFFERENCES), "source-differences")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .select("*", rank))
    return pairs.unionByName(found.where("part = 'term'").select("*", rank).where(F.col("rank") <= top_terms))


# The same report in DuckDB's SQL, over a table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT row_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row_id) >= 30
), sizes AS (
    SELECT lang, count(*) AS terms, sum(n) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT g.lang, g.source, coalesce(sum(c.n), 0) AS n FROM groups g LEFT JOIN counts c USING (lang, source) GROUP BY ALL
), dense AS (
    SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (t.n + 5 * s.terms)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (k.n + 5) // (s.n + 5 * s.terms)::HUGEINT AS q
    FROM totals t JOIN kept k USING (lang) JOIN sizes s USING (lang)
    LEFT JOIN counts c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM dense x JOIN dense y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM pairs UNION ALL
          SELECT lang, source, 'term', term, p - q FROM dense WHERE n > 0 AND p > q)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
