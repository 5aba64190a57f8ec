"""Corpus operators against brute force, round trips and held-out cases on small made-up texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (decontaminate, jaccard_join, jobs, line_dedup, packed_ids, personal_data,
                        sharding, tokens, url_trust)
from larder.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, lines string"
COMMON = "the of and to in a is that it for was on with as by this".split()


def _prose(rng, words):
    made = ["".join(rng.choice(["an", "er", "ti", "on", "re", "st"]) for _ in range(rng.randint(2, 4))) for _ in range(words)]
    return " ".join(w if rng.random() < 0.5 else rng.choice(COMMON) for w in made)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, nulls, empty, blank, short and long texts, ties."""
    rng = random.Random(5)
    texts = [_prose(rng, 120) for _ in range(30)]
    for k in range(6):
        words = texts[k].split()
        for _ in range(k):
            words[rng.randrange(120)] = "changed"
        texts.append(" ".join(words))
    shared = _prose(rng, 12)
    texts += [f"{_prose(rng, 60)}\n {shared.upper()}\t\nshort\n{_prose(rng, 60)}" for _ in range(8)]
    texts += [texts[3], texts[3], None, "", " \n\t\n", "one two", "One TWO", "é" * 12 + "\n" + "é" * 12, _prose(rng, 6000)]
    found = [(k, t, "en" if k % 7 else None, None, None, 1, "x") for k, t in enumerate(texts)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _line_dedup(rows):
    def key(line):
        line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= 10 else None
    first = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)].add(doc_id)
    return {d: "\n".join(x for x in (t or "").split("\n") if key(x) is None or d == min(first[key(x)])) for d, t in rows}


def test_repeated_lines_stay_in_their_first_document(docs, rows):
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == _line_dedup([r[:2] for r in rows])


def test_line_index_takes_insertions_and_deletions(spark, docs, rows):
    index = line_dedup.LineIndex.build(docs.where("doc_id % 2 = 0"), shards=3).insert(docs.where("doc_id % 2 = 1"))
    index = index.delete(docs.where("doc_id in (0, 3, 36)").select("doc_id"))
    left = docs.where("doc_id not in (0, 3, 36)")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(left, index).collect()}
    assert found == _line_dedup([r[:2] for r in rows if r[0] not in (0, 3, 36)])


def test_cuckoo_filters_hold_their_keys_only():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, (30_000, 2))
    filters = line_dedup.add_keys(line_dedup.add_keys([], *keys[:8000].T), *keys[8000:20_000].T)
    assert line_dedup.may_hold(filters, *keys[:20_000].T).all()
    assert line_dedup.may_hold(filters, *keys[20_000:].T).mean() < 0.01
    filters = line_dedup.remove_keys(filters, *keys[:5000].T)
    assert line_dedup.may_hold(filters, *keys[5000:20_000].T).all()
    assert line_dedup.may_hold(filters, *keys[:5000].T).mean() < 0.01


def test_deleted_lines_leave_lines_with_their_fingerprint(spark, empty):
    # Keys made up for the test: the first of the later ones has the early one's fingerprint, and its bucket in the first filter only.
    early = [(7 << 48, 0, d) for d in (1, 2)]
    later = [(high, low, d) for d in (3, 4) for high, low in [((7 << 48) + 1, 16), *((k << 48, k) for k in range(100, 160))]]
    index = line_dedup.LineIndex.build(empty, shards=1)
    for references in (early, early + later):
        index = index._with(spark.createDataFrame(references, "high long, low long, doc_id long"))
    assert len(index.filters.first().filters) == 2
    index = index.delete(spark.createDataFrame([(4,)], "doc_id long"))
    assert [(r.doc_id, [tuple(k) for k in r.lines]) for r in index.dropped_lines().collect()] == [(2, [(7 << 48, 0)])]


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {d: (len(x), component[d]) for d, x in sets.items()}
    assert {r.doc_id for r in jaccard_join.one_of_each(docs).collect()} == set(component.values())


def test_links_across_the_groups_of_a_family(spark):
    """A chain of edits, loose relatives and near copies of one text, in groups of a few sets each."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    texts, chain = [], list(base)
    for _ in range(150):  # each differs from the last by two words, so only neighbours are linked
        chain = list(chain)
        for _ in range(2):
            chain[rng.randrange(300)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(chain))
    for edits, copies in ((3, 100), (9, 150)):
        for _ in range(copies):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(300)] = f"y{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 80 * len(x | y)]
    component = list(range(len(sets)))
    while any(component[a] != component[b] for a, b in links):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert len(set(component)) > 1
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for size in (5, 60):
        found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(frame, size).collect()}
        assert found == dict(enumerate(component))


def test_only_groups_with_enough_in_common_are_opened(spark):
    members = spark.createDataFrame(
        [(1, 0, 0, list(range(10)), 1), (2, 0, 1, [*range(9), 20], 2),  # 9 of 11 in common
         (3, 0, 2, [*range(5), *range(30, 35)], 3), (4, 0, 70, list(range(10)) + [40], 4),
         (5, 0, 71, list(range(9)), 1), (6, 0, 72, list(range(40)), 6)],  # linked already; too large
        "doc_id long, family long, group_no int, tokens array<long>, component long")
    opened = jaccard_join.opened_groups(members, jaccard_join.token_groups(members)).collect()
    assert {(r.doc_id, r.group_no) for r in opened if r.doc_id == 1} == {(1, 1), (1, 70)}
    assert not [r for r in opened if 3 in (r.doc_id, r.group_no + 1) or r.group_no == 72]


def test_similar_sets_meet_in_bands_full_of_others(spark):
    # Sketches are random, so unlike each other, but for pairs that differ in one bit.
    bits = np.random.default_rng(6).integers(-2 ** 63, 2 ** 63, (2400, 2))
    pairs = [(2, 3), (700, 1900), (0, 2399), (5, 2398)]
    for a, b in pairs:
        bits[b] = bits[a] ^ [1, 0]
    sets = [(k, [1], *map(int, b)) for k, b in enumerate(bits)] + [(3000 + k, [2], k % 2 - 1, k % 2 - 1) for k in range(4)]
    frame = spark.createDataFrame(sets, "doc_id long, bands array<long>, bits_high long, bits_low long")
    found = {r.doc_id: r.family for r in jaccard_join._similar_groups(frame).collect()}
    assert found == {d: a for a, b in [*pairs, (3000, 3002), (3001, 3003)] for d in (a, b)}


def test_components_of_a_path(spark):
    path = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91)], "a long, b long")
    assert {r.node: r.component for r in connected_components(path).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_shards_are_even_gapless_and_move_little(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"))
    before = {r.doc_id: r for r in sharding.assign_shards(many, 7).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(many, 8).collect()}
    slots = defaultdict(list)
    for r in before.values():
        slots[r.shard].append(r.slot)
    assert len(before) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(before[d].shard != after[d] for d in before) < 1200
    twice = docs.select("doc_id").unionByName(docs.select(F.lit(None).cast("long").alias("doc_id")))
    assert sharding.assign_shards(twice, 5).count() == twice.count()


def test_chunked_encoding_equals_whole_encoding(docs, rows):
    encoding = tokens._encoding(tokens.read_ranks())
    found = {r.doc_id: r for r in tokens.decode(tokens.encode(docs, chunk_chars=300, overlap_chars=40)).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].ids == encoding.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded) == (text or "").encode()


def test_length_histogram_answers_every_limit(docs, rows):
    lengths = [r.n_tokens for r in tokens.token_lengths(docs).collect()]
    for r in tokens.length_histogram(tokens.token_lengths(docs), block=50).collect():
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.documents_within == sum(n <= r.n_tokens for n in lengths)


def test_packed_ids_return_whole_and_in_order(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packed_ids.VOCABULARY))
    packed_ids.write_packed(docs, f"{scratch_dir}/ids")
    starts = packed_ids.block_starts(spark, f"{scratch_dir}/ids")
    found = packed_ids.read_packed(spark, f"{scratch_dir}/ids").join(starts, ["part", "block"]).collect()
    at = 0
    for row, (doc_id, text, *_) in zip(sorted(found, key=lambda r: r.block_start + r.offset), rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packed_ids.END_ID]
        assert (row.doc_id, row.block_start + row.offset, row.ids) == (doc_id, at, ids)
        at += len(ids)
    encoder = packed_ids.WordEncoder(tokenizer.to_str())
    tokenizer.encode_special_tokens = True
    odd = [None, "", "J\u030c x", "A\u0301.b", "<|endoftext|>", "Don't *stop*\tnow\u00a0É1 23"]
    for text, ids in zip(odd, encoder.encode(pa.array(odd)), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    wide = np.random.default_rng(3).integers(0, 2 ** 59, 500) >> np.random.default_rng(4).integers(0, 59, 500)
    assert (packed_ids.unpack(packed_ids.pack(wide), 500) == wide).all()


def test_benchmark_items_are_found_and_others_left_alone(spark, rows):
    rng = random.Random(9)
    items = [(k, f"{_prose(rng, 25)}. {_prose(rng, 5)}.") for k in range(12)] + [(99, "not there?"), (None, None), (98, ". !")]
    # Short items count as whole sequences, and a very long one needs no other passages than its own.
    items += [(50, "Who wrote Dracula? Bram Stoker."), (51, f"{_prose(rng, 5000)}. {_prose(rng, 300)}.")]
    texts = [(k, f"{_prose(rng, 90)} {items[k][1].upper()} {_prose(rng, 200)}") for k in range(10)]
    texts += [(50, f"{_prose(rng, 300)} who wrote dracula bram stoker {_prose(rng, 9)}"), (51, f"{_prose(rng, 700)} {items[-1][1]} {_prose(rng, 70)}"),
              (52, "Bram Stoker! Who wrote Dracula?")]
    texts += [(100 + r[0], r[1]) for r in rows]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in [*range(10), 50, 51]}
    assert [r.doc_id for r in decontaminate.without_items(frame, bench).where("doc_id < 100").collect()] == [52]
    # Word weights don't depend on how many items are searched at once.
    in_parts = decontaminate.contaminated(frame, bench, index_words=200).collect()
    assert sorted(map(tuple, in_parts)) == sorted(map(tuple, found))


def test_blocks_are_skipped_only_without_a_match():
    rng = np.random.default_rng(5)
    items = [(k, [b"%d" % w for w in rng.zipf(1.3, rng.integers(8, 60)) % 400], 5) for k in range(300)]
    counts = Counter(w for _, words, _ in items for w in set(words))
    found = decontaminate.Items.of(items, counts, len(items), 30.0, decontaminate.Limits())
    (index,) = found.indexes
    for _ in range(200):
        known = np.unique(rng.zipf(1.2, 150) % len(counts))
        scores = index.scores(np.arange(len(items)), known)
        assert index.search(known, 0.5).tolist() == np.flatnonzero(scores >= 0.5 - 1e-6).tolist()


def test_items_are_found_after_passages_with_their_words_only():
    # The item and the texts are made up for the test. The answer repeats words of the question.
    rng = random.Random(4)
    question = " ".join(f"{a}{b}" for a in "klmnp" for b in ("ora", "ibe", "une", "ast"))
    item = f"{question}. nora kibe last mune pora."
    limits = decontaminate.Limits()
    items = [(k, *decontaminate.split_item(t.encode())) for k, t in ((7, item), (8, _prose(rng, 40)))]
    counts = Counter(w for _, words, _ in items for w in set(words))
    find = decontaminate.Items.of(items, counts, 2, 40.0, limits).finder(limits)
    for before in range(0, 130):
        for first in ("", f"{question} {_prose(rng, 200)} "):
            text = f"{_prose(rng, before)} {first}{item} {_prose(rng, 150)}"
            assert [hit[0] for hit in find(text.encode())] == [7], (before, first)


def test_rules_and_links_judge_urls(spark):
    # The hosts are made up for the test.
    pages = [(1, "https://a.NET/x", None), (2, "https://b.example.net/en/1?q", None), (3, "no address", None), (4, None, None),
             (5, "http://farm.test/p", '<a href="https://a.net/">x</a>'), (6, "http://calm.test/p", '<a href="/p">x</a>')]
    found = {r.page_id: r for r in url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.host, r.path, r.rule, r.verdict) for k, r in found.items()} == {
        1: ("a.net", "/x", "net/", "block"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("farm.test", "/p", None, "block"), 6: ("calm.test", "/p", None, "allow")}


def test_trust_equals_page_rank_on_a_long_path(spark):
    # The hosts are made up for the test: a chain of links from a trusted host, and domains under one public suffix.
    names = [f"h{k}x.test" for k in range(25)]
    pages = [(0, "https://good.org/fr/", f'<a href="https://{names[0]}/">x</a>')]
    pages += [(k + 1, f"https://{a}/", f'<a href="https://{b}/">x</a>') for k, (a, b) in enumerate(zip(names, [*names[1:], names[0]], strict=True))]
    pages += [(90, "https://www.one.co.uk/", None), (91, "https://two.co.uk/", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.host: r.trust for r in url_trust.host_trust(frame).collect()}
    hosts = ["good.org", *names]
    rank = {h: 28.0 * (h == "good.org") for h in hosts}
    for _ in range(400):
        passed = {b: 0.85 * rank[a] for a, b in zip(names, [*names[1:], names[0]], strict=True)}
        passed[names[0]] += 0.85 * rank["good.org"]
        rank = {h: passed.get(h, 0) + 0.15 * 28.0 * (h == "good.org") for h in hosts}
    assert all(abs(found[h] - rank[h]) < 0.03 for h in hosts)
    linked = {(r.source, r.target) for r in url_trust.host_edges(frame).collect()}
    assert ("www.one.co.uk", "one.co.uk") in linked and not any("co.uk" in pair for pair in linked)


def test_columns_with_clashing_names_stay(spark):
    texts = [(k, "a line that both documents hold\nand one more", 77, "x", "y", "z", 5, 6) for k in range(2)] + [(None, None, 77, "x", "y", "z", 5, 6)] * 3
    frame = spark.createDataFrame(texts, "doc_id long, text string, n_lines int, _first string, _doc_id string, dropped_lines string, position int, arc int")
    cut = line_dedup.without_repeated_lines(frame, counted=False)
    assert cut.columns == frame.columns and {r.n_lines for r in cut.collect()} == {77}
    one = jaccard_join.one_of_each(frame)
    assert one.columns == frame.columns and one.count() == 4
    placed = sharding.assign_shards(frame.drop("text"), 2).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert {(r.position, r.arc, r._doc_id) for r in placed} == {(5, 6, "y")}


def test_personal_data_spans(spark):
    # All addresses and numbers are made up for the test.
    texts = ["write to é.x a.b@mail.example.com, or +1 (682) 555-5413 now", "4111 1111 1111 1111 and 4111111111111112", "at 10.0.0.255 not 10.0.0.256",
             None, "", "1" * 30_000, "a" * 30_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.personal_data(frame).collect()}
    assert found == {0: [("email", 13, 33), ("phone", 38, 55)], 1: [("card", 0, 19)], 2: [("ip", 3, 13)], 3: [], 4: [], 5: [], 6: []}


def test_numbers_and_addresses_without_their_mark_are_found(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(12)
    texts, planted = [], {}
    for k in range(1200):
        number = f"{rng.randint(1, 9)} ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 9)))
        marked = k % 8
        phone, address = f"{'+' if marked else ''}{number}", f"{name}{'@' if marked else ' [at] '}mail.example.com"
        text = f"{_prose(rng, 20)} call {phone} or write to {address} {_prose(rng, 5)}"
        if not marked:
            planted[k] = {("email", text.index(address), text.index(address) + len(address)),
                          ("phone", text.index(phone), text.index(phone) + len(phone))}
        texts.append((k, text, 1))
    # Other numbers: amounts, years and codes.
    texts += [(5000 + k, f"{_prose(rng, 20)} {rng.randint(10 ** 7, 10 ** 9)}.{rng.randint(10, 99)} in {rng.randint(1900, 2030)} {_prose(rng, 5)}", 1)
              for k in range(1200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, start int").repartition(4)
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.found} for r in personal_data.personal_data(frame).collect()}
    caught = sum(spans <= found[k] for k, spans in planted.items())
    assert caught > 0.9 * len(planted)
    assert sum(bool(found[k]) for k in found if k >= 5000) <= 0.02 * 1200


def test_texts_with_very_many_numbers(spark):
    text = "+1 555 010 9999, " * 20_000
    (row,) = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.end) for s in row.base] == [(17 * k, 17 * k + 15) for k in range(20_000)]


def test_all_jobs_take_empty_tables(spark, empty, scratch_dir):
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    for job in (jobs.document_quality, jobs.document_lines, jobs.near_duplicate_documents, jobs.benchmark_leaks,
                jobs.document_shards, jobs.document_bpe, jobs.page_verdicts, jobs.document_personal_data,
                jobs.packed_documents, jobs.context_lengths, corpus_pipeline.run):
        assert job(spark, scratch_dir).isEmpty(), job.__name__


def test_pipeline_decodes_what_it_keeps(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "no such item in any of these texts at all here")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    expected = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in kept.collect()}
    assert {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.run(spark, scratch_dir).collect()} == expected
