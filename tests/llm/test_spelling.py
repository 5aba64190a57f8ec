"""Spelling variants against a comparison of all pairs of words."""

import random
import zlib

import pytest

from larder.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def _expected(counts):
    words = {w: n for w, n in counts.items() if n >= 2}
    found = {}
    for word, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _one_edit(word, v))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = (form, n, len(near), words[form] if form else None)
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        yield (word, found[word][0], root, *found[word][1:])


@pytest.mark.parametrize("index_words, block", [(1000, 4096), (40, 64)])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, index_words, block):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(3)
    counts = {}
    for _ in range(250):
        # Few letters and a common start, so that edits meet repeated letters and one half is crowded.
        word = rng.choice(["aabbab", "aabb", "", ""]) + "".join(rng.choice("abé") for _ in range(rng.randint(7, 9)))
        counts[word] = rng.choice([1, 2, 3, 30, 400, 5000])
        for _ in range(3):
            at = rng.randrange(len(word))
            slip = word[:at] + rng.choice(["", "a", "bÿ", word[at] * 2]) + word[at + 1:]
            if len(slip) >= 7:
                counts.setdefault(slip, rng.choice([1, 2, 2, 3, 40]))
    rows = spelling.spelling_groups(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")).collect()
    assert sorted(map(tuple, rows)) == sorted(_expected(counts), key=lambda r: r[0])
    assert sum(r.form is not None for r in rows) > 50


def test_words_and_slips_of_odd_texts(spark):
    texts = [(1, "Wandering wandering, ÉCLAIRS×x short"), (2, None), (3, ""), (None, "wandering"), (31, "x" * 50_000),
             (4, "wandering_wanderers")] + [(k, "wandering") for k in range(100, 200)]
    docs = spark.createDataFrame([(t, k, 5) for k, t in texts], "text string, doc_id long, n long")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {
        "wandering": 104, "Éclairs×x": 1, "x" * 50_000: 1, "wanderers": 1}
    slips = {r.word: r.n for r in spelling.word_counts(docs, slips=True).collect()}
    expected = 0
    for k in range(100, 200):
        mark = zlib.crc32(f"{k}:wandering".encode())
        expected += mark % 31 == 0
    assert sum(n for w, n in slips.items() if len(w) == 8) >= expected > 0
    assert spelling.spelling_groups(spelling.word_counts(docs.limit(0))).count() == 0
