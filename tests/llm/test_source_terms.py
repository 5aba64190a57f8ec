"""The source divergence audit against the same report in SQL."""

import random

import duckdb
import numpy as np

from larder.llm import source_terms

COLUMNS = "doc_id long, text string, lang string, source string, n long, term string"


def _sql(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [r[:4] for r in rows])
    return sorted(con.execute(source_terms.SOURCE_DIVERGENCE_SQL).fetchall())


def test_report_equals_sql_with_terms_of_all_lengths(spark):
    rng = random.Random(1)
    terms = ["a", "Straße", "eightxyz", "ninexyzab", "sixteen" + "é" * 4 + "x", "q" * 17, "q" * 16, "q" * 33, "ü" * 40, "日本語" * 9,
             "long" * 500, *(f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(90))]
    rows = []
    for k in range(400):
        some = rng.choices(terms, [1 + 5 * (t[0] == "a" and k % 3 == 0) for t in terms], k=rng.randint(0, 80))
        rows.append((k, rng.choice([" ", "1", "\n", "\t"]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in some),
                     rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), 1, "x"))
    # A language without a kept term, a source without text, repeated rows.
    rows += [(900, "rare words", "fr", "s1", 1, "x"), (901, None, "fr", "s2", 1, "x"), (902, "", "en", "bare", 1, "x"), *rows[:40]]
    found = source_terms.source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(5))
    expected = _sql(rows)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected
    assert ("fr", "s1", "pair", "s2", 0, 1) in expected and len(expected) > 300


def test_shares_are_exact_beyond_64_bits():
    counts, totals = np.array([7 * 10 ** 12, 3, 0]), np.array([9 * 10 ** 12 + 7, 10 ** 13, 40])
    expected = [1 + 10 ** 9 * (int(c) + 5) // int(t) for c, t in zip(counts, totals, strict=True)]
    assert source_terms.shares(counts, totals).tolist() == expected


def test_sums_passed_on_early_are_the_same(spark, monkeypatch):
    rows = [(k, f"alpha beta {'gamma' if k % 2 else 'delta'}", "en", f"s{k % 7}", 1, "x") for k in range(300)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    monkeypatch.setattr(source_terms, "HELD_SUMS", 5)
    assert sorted(map(tuple, source_terms.source_divergence(docs).collect())) == _sql(rows)


def test_empty_table(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0
