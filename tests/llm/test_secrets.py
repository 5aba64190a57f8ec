"""Secrets in texts. All keys and passwords here are made up for the tests."""

import random
import string

import numpy as np

from larder.llm import secrets

SYLLABLES = "an er ti on re st ing tion the and for ver ment al".split()


def _prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def _key(rng, n, letters=string.ascii_letters + string.digits):
    return "".join(rng.choices(letters, k=n))


def test_known_formats():
    text = 'password: short, passwd = "longenough-yes" API_KEY=\'abcdefgh\' AKIAABCDEFGHIJKL AKIASHORT ' + "0af" * 11
    found = [(kind, text[a:b]) for a, _, b, kind in secrets.known_secrets(text)]
    assert found == [("assign", 'passwd = "longenough-yes'), ("assign", "API_KEY='abcdefgh"),
                     ("access", "AKIAABCDEFGHIJKL"), ("hex", "0af" * 11)]


def test_scores_are_even_for_random_strings_and_low_for_text():
    rng = random.Random(2)
    for letters in ("0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"):
        scores = secrets.randomness([_key(rng, 40, letters).encode() for _ in range(2000)])
        assert abs(np.mean(scores) - 0.5) < 0.06
        assert abs(np.mean(scores > 0.8) - 0.2) < 0.06
    plain = secrets.randomness([_prose(rng, 60).replace(" ", "")[:40].encode() for _ in range(2000)])
    assert np.mean(plain > 0.1) < 0.02
    assert max(secrets.randomness([b"a" * 40, b"ab" * 20, b"0" * 5000])) < 1e-3


def test_random_strings_are_found_and_text_left_alone(spark):
    rng = random.Random(4)
    rows, keys = [], {}
    for k in range(1500):
        text = _prose(rng, 80)
        if k % 10 == 0:
            keys[k] = _key(rng, 40)
            text = f"é {text}\nuse {keys[k]} for it"
        elif k % 10 == 1:  # long words and numbers are no secrets
            text += " " + _prose(rng, 12).replace(" ", "") + " 12345678901234567890"
        rows.append((k, text, "x", 1))
    rows += [(2000, None, "x", 1), (2001, "", "x", 1), (None, f"token={keys[0]}", "x", 1), (0, rows[0][1], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, start int").repartition(4)
    found = secrets.secrets(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    caught = {r.doc_id for r in found if r.doc_id in keys and
              [texts[r.doc_id][s.start:s.end] for s in r.found] == [keys[r.doc_id]]}
    assert len(caught) > 0.9 * len(keys)
    assert sum(bool(r.found) for r in found if r.doc_id not in keys) <= 1 + 0.08 * len(keys)
    assert [[s.kind for s in r.found] for r in found if r.doc_id is None] == [["assign"]]


def test_all_of_a_text_counts_as_ordinary(spark):
    # One long text shows how ordinary text scores as well as many short ones do.
    rng = random.Random(6)
    key = [_key(rng, 40) for _ in range(30)]
    rows = [(0, _prose(rng, 20_000)), *((k + 1, f"use {key[k]} for it") for k in range(30))]
    found = secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(found) > 0").collect()
    assert len(found) >= 27 and 0 not in {r.doc_id for r in found}


def test_short_strings_need_more_evidence(spark):
    # Scores of 100 strings of each length, in 10 steps; ordinary text reaches high scores when short.
    tested = [(None, None, n, s) for n in (16, 64) for s in range(0, 200, 2)]
    windows = [(16, s) for s in range(0, 200, 20) for _ in range(40 - s // 5)] + [(64, 0)] * 1000
    rows = spark.createDataFrame([(1, [], tested, windows)], secrets.FOUND)
    limits = secrets.score_limits(rows)
    assert limits[64] <= 2 and limits.get(16, 201) > 100


def test_empty_table_and_very_long_texts(spark):
    schema = "doc_id long, text string"
    assert secrets.secrets(spark.createDataFrame([], schema)).count() == 0
    text = "password " * 20_000 + " " * 50_000 + "a" * 200_000 + "secret=" + "é" * 9 + "AKIA" * 9
    (row,) = secrets.secrets(spark.createDataFrame([(1, text)], schema)).collect()
    assert [(s.kind, text[s.start:s.end]) for s in row.base if s.kind == "access"] == [("access", "AKIA" * 9)]
