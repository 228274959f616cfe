"""Text operators against plain recomputation, on small rows with odd cases. All texts are made up."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from strata.llm import batches, bpe, language, line_rules, lm_scoring, mixing, packed_ids, quality, queries, simhash

LONG = " ".join(f"word{i % 700} and, more" for i in range(9000))
TEXTS = [None, "", " \t\n", "One two", "One two", "Don't STOP now, 12 cafés!", "aaa aaaa aaaaa ΑΣ ß İx 你好  x",
         "made <|endoftext|>up", "a b c d e f g h i\n" * 3, "same line here\nsame line here\nother ### line", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """An extra column has a name that results use too."""
    rows = [(i, t, "en", None if i == 3 else "h", "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_matches_the_library(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    got = docs.select("doc_id", bpe.encode_column(docs, tokenizer_path).alias("x")).collect()
    for row in got:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.x.ids, "<u4").tolist() == ids
        assert row.x.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_corpus_reads_back(spark, docs, tokenizer_path, scratch):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed_ids.write_packed(docs.repartition(3), tokenizer_path, f"{scratch}/p", end_id=1, block_ids=50)
    got = packed_ids.read_packed(spark, f"{scratch}/p").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    every = [i for row in got for i in row.ids]
    for at, count in ((0, 1), (3, 90), (45, 0), (40, len(every)), (len(every) - 1, 5), (len(every), 5)):
        run = packed_ids.read_run(spark, f"{scratch}/p", at, count).orderBy("start").collect()
        assert [i for r in run for i in r.ids] == every[at:at + count]
        assert all(r.ids == every[r.start:r.start + len(r.ids)] for r in run)
    packed_ids.write_packed(docs.limit(0), tokenizer_path, f"{scratch}/none", end_id=1)
    assert packed_ids.read_packed(spark, f"{scratch}/none").count() == 0
    assert packed_ids.read_run(spark, f"{scratch}/none", 0, 10).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_any_run_of_packed_ids_can_be_read(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 301).astype("<u4")
    packed = packed_ids.pack(ids, width)
    for start, count in ((0, 301), (13, 1), (255, 46), (300, 1)):
        assert packed_ids.unpack(packed, width, start, count).tolist() == ids[start:start + count].tolist()


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(spark, docs):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = [_fingerprint(t) for t in TEXTS]
    assert [int(got[i].fingerprint, 16) for i in range(len(TEXTS))] == prints
    assert got[2].component_id == 0 and got[4].component_id == 3


def test_close_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(2)
    base = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 40)]
    flip = lambda v, bits: int(np.int64(v) ^ np.bitwise_or.reduce([np.int64(np.uint64(1 << int(b)).view("i8")) for b in bits]))
    values = sorted({*base, *(flip(v, rng.choice(64, n, replace=False)) for v in base for n in (1, 2, 3, 4, 5))})
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1:]
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "value bigint"))
    assert {tuple(r) for r in found.collect()} == expected


def test_rule_measures_match_a_plain_count(docs):
    checked = line_rules.apply_line_rules(docs)
    assert checked.columns == [*docs.columns, "rules", "clean_text"]
    for row in checked.collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.split()]
        r = row.rules
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.kept != r.base_failed


def test_lines_that_a_host_repeats_are_removed(spark):
    body = lambda i: " ".join(f"own{chr(97 + i)}{'x' * k}" for k in range(30))
    rows = [(i, "Home  | page 7\n" + body(i), "h") for i in range(20)]
    rows += [(100 + i, f"HOME  | page {i}\nfew words", "h") for i in range(2)]
    rows += [(200 + i, "\n".join(f"copied line {k} " + body(k) for k in range(3)), "h") for i in range(15)]
    got = {r.doc_id: r for r in line_rules.apply_line_rules(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got[0].clean_text == body(0) and got[0].rules.removed_words == 4 and got[0].rules.kept
    assert got[200].rules.kept and got[200].rules.removed_words == 0  # copies of one document are no boilerplate
    assert not got[100].rules.kept


def test_template_lines_are_removed_where_pages_have_little_else(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    template = "\n".join(f"menu entry {letters(k)}" for k in range(10))
    rows = [(i, f"{template}\nown {letters(i)}", "h") for i in range(200)]
    got = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {(r.clean_text, r.rules.removed_words, r.rules.kept) for r in got} == {
        (f"own {letters(i)}", 30, False) for i in range(200)}


def test_quality_is_learned(spark):
    texts = [(i, " ".join(f"w{(i * k) % 50}" + ("&&&" if i % 3 == 0 else "") for k in range(1, 40))) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)],
                                   "doc_id bigint, quality int")
    model = quality.train_quality(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs, model).alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    blank = quality.train_quality(docs, labels.limit(0))
    assert {r.s for r in docs.select(quality.quality_score(docs, blank).alias("s")).collect()} == {0.5}


def test_language_is_learned(spark):
    # Two made-up languages with their own letter patterns.
    make = lambda a, i: " ".join("".join(a[(i * 7 + k * j) % len(a)] for j in range(1, 5)) for k in range(1, 30))
    rows = [(i, make(("ba", "de", "lo") if i % 2 else ("shr", "ikt", "umn"), i), "aa" if i % 2 else "bb")
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    models = language.train_languages(docs.where("doc_id < 150"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.predict_language(docs, models).alias("p")).collect()}
    assert all(got[i].lang == ("aa" if i % 2 else "bb") and 0 <= got[i].score <= 1 for i in range(150, 200))
    assert (got[900].lang, got[901].lang, got[901].score) == ("und", "und", 0.0)
    none = language.predict_language(docs, language.train_languages(docs.limit(0)))
    assert {r.p.lang for r in docs.select(none.alias("p")).collect()} == {"und"}


def test_a_language_with_one_text_is_predicted(spark):
    """Whatever its id is. The words are made up."""
    common = [(i, f"tolo mako lota {'kalo ' * (i % 3)}", "a") for i in range(40)]
    for rare in range(100, 106):
        docs = spark.createDataFrame([*common, (rare, "wrix gwyx xirg", "b")], "doc_id bigint, text string, lang string")
        models = language.train_languages(docs)
        assert sorted(models.models) == ["a", "b"] and "b" not in models.limits
        found = docs.where("lang = 'b'").select(language.predict_language(docs, models).alias("p")).first().p
        assert found.lang == "b" and found.accepted


def test_kneser_ney_probabilities_sum_to_one():
    model = language.train_characters({"abc": 3, "abd": 1, "cab": 2}, order=3)
    codes, scored = language._characters(["ab" + c for c in "abcd"] + ["ab"], 3)
    hashes = language._hashes(codes, 3)
    before = [np.concatenate([np.zeros(1, np.uint64), h[:-1]]) for h in hashes]
    logs = language.score_characters(model, hashes, before, 3)
    after_ab = [np.exp(logs[i]) for i in np.cumsum([6] * 4) - 2] + [np.exp(logs[-1])]
    assert sum(after_ab) == pytest.approx(1, abs=0.05)


def test_texts_like_the_target_score_lower(spark):
    rows = [(i, ("red green blue " if i % 4 == 0 else "blue green red ") * 20) for i in range(80)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in lm_scoring.loss_differences(docs, docs["doc_id"] % 8 == 0).collect()}
    assert got[4].difference < 0 < got[1].difference and got[4].n_tokens == 60
    assert (got[900].n_tokens, got[900].difference) == (0, None)


@pytest.mark.parametrize("part_words", [1_000_000, 40, 1])
def test_losses_match_a_plain_bigram_model(spark, docs, part_words):
    """Also for repeated rows, extra columns and texts spread over many parts."""
    rng = np.random.default_rng(8)
    more = [(50 + i, " ".join(rng.choice(["One", "two", "x", "line", "aaa", f"w{i % 7}"], rng.integers(0, 12))), "", "", "")
            for i in range(60)]
    docs = docs.unionByName(spark.createDataFrame([*more, more[5], more[5], (None, "two x", "", "", "")], docs.schema)).repartition(3)
    rows = [(r.doc_id, [b"", *(r.text or "").lower().encode().split(), b""]) for r in docs.collect()]
    vocabulary = {w for _, t in rows for w in t}

    def loss(words, texts, weight=50.0):
        single, pairs = Counter(w for t in texts for w in t[1:]), Counter(p for t in texts for p in zip(t, t[1:]))
        total = 0.0
        for a, b in zip(words, words[1:]):
            prior = (single[b] + 1) / (single.total() + len(vocabulary))
            total -= np.log((pairs[a, b] + weight * prior) / (single[a] + weight))
        return total / (len(words) - 1)

    chosen = lambda doc_id: doc_id is not None and doc_id % 3 == 0
    expected = []
    for i, (doc_id, words) in enumerate(rows):
        others = [r for j, r in enumerate(rows) if j != i]
        a, b = loss(words, [t for d, t in others if chosen(d)]), loss(words, [t for _, t in others])
        expected.append((-1 if doc_id is None else doc_id, len(words) - 2, *((a, b, a - b) if len(words) > 2 else (9, 9, 9))))
    found = lm_scoring.loss_differences(docs, docs["doc_id"] % 3 == 0, part_words=part_words)
    got = [tuple(-1 if i == 0 and v is None else 9 if v is None else v for i, v in enumerate(r)) for r in found.collect()]
    assert np.allclose(sorted(got), sorted(expected))
    assert lm_scoring.loss_differences(docs.limit(0), docs["doc_id"] > 0).count() == 0


def test_all_good_documents_count_for_the_target(spark, scratch):
    ids = spark.range(21_000).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "'red green blue' AS text").write.parquet(f"{scratch}/documents.parquet")
    ids.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    scores = queries.target_likeness(spark, scratch).agg({"difference": "min"}).first()
    assert scores[0] == pytest.approx(0, abs=1e-9)  # the target is the whole corpus


def test_mix_meets_the_targets_of_every_category(spark):
    """Also those of the smallest of many sources."""
    rows = [(f"s{i}", f"l{j}", f"t{k}", 1000 // (i + 1) + 50 * j + 10 * ((i + j + k) % 3) + 5)
            for i in range(150) for j in range(2) for k in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens bigint")
    chances = {r[:3]: r.chance for r in mixing.mix_chances(cells, "source", "lang", "topic").collect()}
    for column in range(3):
        have, drawn = Counter(), Counter()
        for r in rows:
            have[r[column]] += r[3]
            drawn[r[column]] += r[3] * chances[r[:3]]
        flat = {k: n ** 0.7 for k, n in have.items()}
        assert {k: n / sum(drawn.values()) for k, n in drawn.items()} == pytest.approx(
            {k: n / sum(flat.values()) for k, n in flat.items()})


def test_mix_keeps_rows_and_draws_by_id(docs):
    got = mixing.mix_documents(docs.union(docs)).collect()
    assert len(got) == 2 * len(TEXTS)
    assert len({(r.doc_id, r.sampled) for r in got}) == len(TEXTS)
    assert all(0 <= r.probability <= 1 for r in got)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.simhash_groups(none).count() == 0
    assert line_rules.apply_line_rules(none).count() == 0
    assert zlib.crc32(b"") == packed_ids.checksum(np.zeros(0, "<u4"))[0]


def test_counts_of_many_parts_are_added_in_little_memory():
    keys, parts = np.arange(0, 120_000, 3, dtype=np.uint64), 50
    asked, once = lm_scoring.squeeze(np.diff(keys, prepend=np.uint64(0))), lm_scoring.squeeze(np.ones(len(keys), "<u4"))
    requests = pa.table({"part": range(parts), "shard": pa.array([0] * parts, pa.int32()),
                         **{name: [raw] * parts for name, raw in (("keys", asked), ("everywhere", once), ("chosen", once))}})
    tracemalloc.start()
    answers = lm_scoring._add_up(requests)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all((lm_scoring.unsqueeze(a.as_py(), "<i8") == parts).all() for a in answers["everywhere"])
    assert peak < 60 * parts * len(keys)


def test_few_rows_of_a_large_batch_are_python_objects_at_once(spark):
    texts = spark.range(2500).coalesce(1).selectExpr("id", "cast(id AS string) AS text")
    found = batches.text_column(texts["text"], "together int, same string",
                                lambda: lambda t: [[len(t)] * len(t), [x.decode() for x in t]])
    rows = texts.select("text", found.alias("f")).select("text", "f.*").collect()
    assert len(rows) == 2500 and all(r.text == r.same and r.together <= 1000 for r in rows)
