"""Ranked search, sequence packing and middle filling against plain recomputation. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import fill_middle, packing, ranked_search

TEXTS = [None, "", " \n\t", "One two", "One two", "no end\nof line", "a\n\nb\n", "Über-CAFÉ 12x; one, one", "\n",
         "made <P>up", "long   space \n  and <|endoftext|> text", "two two two ONE", "word " * 900 + "\nlast",
         "line of text\n" * 700]
ROWS = "doc_id bigint, text string, score string, rank string"


@pytest.fixture(scope="module")
def docs(spark):
    """Two extra columns have names that results use too; one id is null and one occurs twice."""
    rows = [(i, t, "mine", "too") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "one more", "mine", "too"), (3, "three ones", "mine", "too")], ROWS)


# ---------------------------------------------------------------- search

def _plain_search(rows, item, k):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                       re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    texts = [(i, terms(t)) for i, t in rows if terms(t)]
    n_docs, total = len(texts), sum(len(t) for _, t in texts)
    found = []
    for doc_id, words in texts:
        score, m = 0, 100 - 50 + 50 * len(words) * n_docs // total
        for w in set(terms(item)):
            df, tf = sum(w in t for _, t in texts), words.count(w)
            score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
        if score > 0:
            found.append((-score, doc_id is None, doc_id))
    return [(rank + 1, d, -s) for rank, (s, _, d) in enumerate(sorted(found)[:k])]


@pytest.mark.parametrize("passes, postings", [(10**6, 10**6), (1, 5)])
def test_search_matches_a_plain_ranking(spark, docs, passes, postings):
    rng = random.Random(4)
    more = [(100 + i, " ".join(rng.choices("one two cafés café Über X12 12x text of line".split(), k=rng.randint(1, 9))),
             "", "") for i in range(150)]
    docs = docs.unionByName(spark.createDataFrame(more, ROWS)).repartition(3)
    items = [(1, "One CAFÉ two?"), (2, None), (3, "nowhere"), (4, "of über 12x, one more line " * 3), (4, "text")]
    got = defaultdict(list)
    found = ranked_search.search_texts(docs, spark.createDataFrame(items, "item_id int, text string"), k=20,
                                       most_words=passes, block_postings=postings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    for r in found.collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert set(got) == {1, 4}
    assert sorted(got[1]) == _plain_search(rows, items[0][1], 20)
    assert sorted(got[4], key=str) == sorted(_plain_search(rows, items[3][1], 20) + _plain_search(rows, "text", 20), key=str)


def test_intervals_find_the_best_documents():
    rng = np.random.default_rng(5)
    n, words = 3000, 30
    held = rng.random((words, n)) < rng.random((words, 1)) ** 3
    word, owner = np.nonzero(held)
    impacts = rng.integers(0, 50, len(word))
    ids = rng.permutation(n)
    index = ranked_search.ImpactIndex(ids, owner, word, impacts)
    for chosen in (np.array([3]), np.arange(words), np.array([0, 7, 29])):
        found = ranked_search.Found.nothing(40)
        index.search(chosen, found, leaf=8, at_once=3)
        scores = np.bincount(owner, impacts * np.isin(word, chosen), n).astype(int)
        best = sorted((-s, i) for s, i in zip(scores, ids) if s > 0)[:40]
        assert list(zip(-found.scores, found.ids)) == best


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert ranked_search.search_texts(docs.limit(0), items).count() == 0
    assert ranked_search.search_texts(docs, items.limit(0)).count() == 0


# ---------------------------------------------------------------- packing

def _fewest(items, size):
    """The smallest number of sequences, by trying every arrangement."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - items[i]])
        place(i + 1, [*rooms, size - items[i]])

    place(0, [])
    return best


def test_fixed_sets_belong_to_a_best_plan():
    rng = random.Random(6)
    for _ in range(1500):
        size, shortest = rng.choice([6, 10, 13, 20, 30]), rng.choice([1, 1, 2, 5])
        items = sorted((rng.randint(shortest, size) for _ in range(rng.randint(0, 9))), reverse=True)
        left = np.bincount(np.array(items, int), minlength=size + 1)
        fixed = packing.dominating_sets(left)
        rest = [n for n in range(size, 0, -1) for _ in range(left[n])]
        assert sum(g.copies for g in fixed) + _fewest(rest, size) == _fewest(items, size), items


def test_large_plans_are_nearly_full():
    lengths = np.minimum(np.random.default_rng(7).lognormal(6.4, 1, 200_000).astype(int) + 1, 2048)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=2049))
    assert plan.n_sequences <= 1.001 * lengths.sum() / 2048


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_hold_every_token_once(docs, tokenizer_path):
    size = 100
    got = packing.pack_documents(docs.repartition(3), tokenizer_path, size=size).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()
                      if r.doc_id != 3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.piece == 0 or r.length == size)
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 3:
            pieces[r.doc_id].append((r.piece, r.start, ids))
    texts = []
    for own in pieces.values():
        texts.append([])
        for number, (piece, start, ids) in enumerate(sorted(own)):
            assert (piece, start) == (number, len(texts[-1]))
            texts[-1] += ids
    assert sorted(texts) == expected
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size


def test_packing_of_an_empty_table(docs, tokenizer_path):
    assert packing.pack_documents(docs.limit(0), tokenizer_path).count() == 0


# ---------------------------------------------------------------- middle filling

@pytest.mark.parametrize("percent", [100, 40])
def test_middle_filling_matches_plain_slicing(docs, percent):
    got = docs.select("doc_id", "text", fill_middle.fill_middle(
        percent=percent, fields="output string, again string",
        give=lambda output, form: (output.text().decode(), fill_middle.restore(output.text(), form).text().decode())
    ).alias("x")).collect()
    forms = set()
    for r in got:
        text, x = r.text or "", r.x
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or "<P>" in text or h[2] % 100 >= percent:
            expected = (len(units), "plain", None, None, text, text)
        elif h[3] % 100 < 50:
            expected = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text)
        else:
            expected = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text)
        assert tuple(x) == expected
        forms.add(x.form)
    assert forms == {"plain", "spm", "psm"}


def test_digests_are_those_of_the_texts(docs):
    made = fill_middle.fill_middle(fields="a string, b string", give=fill_middle.digests)
    text = fill_middle.fill_middle()
    for r in docs.select("text", made.alias("x"), text.alias("y")).collect():
        assert r.x.a == hashlib.sha256(r.y.output.encode()).hexdigest()
        assert r.x.b == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_pieces_are_cut_anywhere():
    pieces = fill_middle.Pieces.joined([fill_middle.Pieces.of(b"abc"), fill_middle.Pieces.of(b""), fill_middle.Pieces.of(b"defg")])
    for a in range(8):
        for b in range(a, 8):
            parts = [p.text() for p in pieces.cut(a, b)]
            assert parts == [b"abcdefg"[:a], b"abcdefg"[a:b], b"abcdefg"[b:]]
