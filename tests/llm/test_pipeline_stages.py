"""What each stage of the corpus pipeline keeps, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import mixing

#: The last columns have names that the stages use for their own results.
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, rules string, topic string, sampled string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "own", "own", "own") for i, t, lang, source in rows],
                                 COLUMNS)


def _prose(rng, n=60, words=200):
    return " ".join(f"w{rng.randint(0, words)}" for _ in range(n))


def test_bad_quality_goes(spark, scratch):
    rng = random.Random(1)
    rows = [(i, _prose(rng) if i % 2 else " ".join(f"&&{rng.randint(0, 20)}" for _ in range(60)), "en", "h") for i in range(400)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = _docs(spark, [*rows, (None, None, None, None)])
    kept = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect() if r.doc_id is not None] == list(range(1, 400, 2))


def test_texts_that_fail_the_rules_go(spark, scratch):
    rng = random.Random(2)
    rows = [(1, _prose(rng), "en", "h"), (2, "too short", "en", "h"), (3, "the same eight words again and again here " * 9, "en", "h"),
            (4, None, None, None), (1, _prose(rng), "en", "h")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.apply_quality_rules(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r.doc_id == 1)


def test_one_document_of_each_group_stays(spark, scratch):
    rng = random.Random(3)
    a, b, c = (_prose(rng) for _ in range(3))
    rows = [(1, a, "en", "h"), (5, a, "en", "h"), (5, b, "en", "h"), (7, c, "en", "h"), (7, c, "en", "h"), (None, b, "en", "h"),
            (9, None, "en", "h"), (8, "", "en", "h")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (5, b), (7, c), (8, "")])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), scratch).count() == 0


@pytest.mark.parametrize("size", [1500, 6000])
def test_the_mix_meets_its_budget_at_every_size(spark, scratch, size):
    rng = random.Random(4)
    rows = [(i, _prose(rng, 20), "en" if i % 10 else "de", "big" if i % 3 else f"s{i % 7}") for i in range(size)]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert kept.columns == docs.columns
    sources = [r.source for r in kept.collect()]
    assert len(sources) == pytest.approx(size / 4, rel=0.12)
    assert sources.count("big") / len(sources) < 0.66
    report = {(r.kind, r.category): r for r in mixing.margin_report(mixing.mix_documents(docs.select("doc_id", "text", "lang", "source"))).collect()}
    assert report["source", "big"].drawn == pytest.approx(report["source", "big"].target, rel=0.05)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), scratch).count() == 0


def test_texts_on_one_subject_share_a_topic(spark):
    rng = random.Random(5)
    rows = [(i, " ".join([*(f"s{i % 4}x{rng.randint(0, 40)}" for _ in range(15)), *(f"all{rng.randint(0, 9)}" for _ in range(15))]))
            for i in range(400)] + [(4000, None), (4001, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = mixing.learn_topics(docs, topics=4)
    found = {r.doc_id: r.x for r in docs.select("doc_id", mixing.text_topic(docs, model).alias("x")).collect()}
    assert [len({found[i].topic for i in range(s, 400, 4)}) for s in range(4)] == [1] * 4
    assert len({found[i].topic for i in range(4)}) == 4
    assert tuple(found[4000]) == (0, None) and tuple(found[4001]) == (1, None)


def test_topics_know_words_that_few_of_many_texts_have(spark):
    rows = [(i, f"s{i % 4}a s{i % 4}b s{i % 4}c" + (f" rare{i // 3}" if i < 120 else "")) for i in range(9000)]
    model = mixing.learn_topics(spark.createDataFrame(rows, "doc_id bigint, text string"), topics=4)
    alone = spark.createDataFrame([(f"rare{i}",) for i in range(40)], "text string")
    assert alone.select(mixing.text_topic(alone, model)["topic"].alias("t")).where("t IS NULL").count() == 0


def test_token_ids_are_those_of_the_library(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _docs(spark, [(1, "Some text, here.", "en", "h"), (1, None, None, None), (2, "", "en", "h")])
    got = corpus_pipeline.encode_tokens(spark, docs, scratch).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in ("Some text, here.", "", "")]
    assert [r.n_tokens for r in got] == [len(r.ids) // 4 for r in got]
