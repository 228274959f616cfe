"""Mixing a corpus to target shares of sources, languages and topics.

Tokens are counted by source, language and topic. Iterative proportional fitting
finds a weight for each such cell so that all three kinds of shares are met at
once. Documents are then drawn with probabilities in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_column
from strata.session import new_run_dir

#: Category of nulls.
NONE = "(none)"

#: A text's distinct words, as pairs of a hash or number and a count, both of 32 bits.
PAIR_BYTES = 8
COUNTED = "n_tokens bigint, words binary"


@dataclass(frozen=True)
class Topics:
    """Hashes of the words that tell topics apart, in ascending order, and each one's log probability by topic."""
    words: np.ndarray
    scores: np.ndarray

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's row in ``scores``, and whether it has one."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return at, self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)

    def closest(self, texts: list[bytes]) -> list[str | None]:
        """For the counted words of each text, the topic that they fit best; none without a word that the topics know."""
        text, word, n = word_pairs(texts)
        at, known = self.number(word)
        text, at, n = text[known], at[known], n[known]
        if not len(at):
            return [None] * len(texts)
        best = np.stack([np.bincount(text, n * s[at], len(texts)) for s in self.scores.T.copy()]).argmax(axis=0)
        return [f"topic{t}" if k else None for t, k in zip(best.tolist(), np.bincount(text, minlength=len(texts)).tolist())]


def word_counter() -> Callable[[list[bytes | None]], list]:
    """A function that gives the number of words of each text, and the distinct ones with their counts.

    Words are separated by ASCII white space and told apart without case and outer punctuation.
    """
    def count(texts: list[bytes | None]) -> list:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words, lengths = split.flatten().dictionary_encode(), pc.fill_null(pc.list_value_length(split), 0)
        plain = pc.ascii_lower(pc.ascii_trim(words.dictionary, characters=".,;:!?()\"'")).view(pa.large_binary())
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, plain.to_pylist()), np.uint64, len(plain))
        number = words.indices.to_numpy()
        real = pc.binary_length(words.dictionary).to_numpy()[number] > 0  # white space at either end leaves an empty word
        text = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths.to_numpy())[real]
        pairs, n = np.unique(text << np.uint64(32) | hashes[number[real]], return_counts=True)
        raw = np.stack([pairs & np.uint64(0xFFFFFFFF), n.astype(np.uint64)], axis=1).astype("<u4").tobytes()
        ends = PAIR_BYTES * np.searchsorted(pairs >> np.uint64(32), np.arange(len(texts)), "right")
        return [np.bincount(text.astype(np.intp), minlength=len(texts)), [raw[i:j] for i, j in zip([0, *ends], ends)]]
    return count


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all distinct words of some texts: the text's place in the list, the word, and its count."""
    word, n = np.frombuffer(b"".join(texts), "<u4").reshape(-1, 2).T
    return np.repeat(np.arange(len(texts)), [len(t) // PAIR_BYTES for t in texts]), word, n


def topic_words(texts: DataFrame, most_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``most_words`` words that most texts have, in ascending order, and the rarity of each.

    Words in over a third of the texts or in fewer than three are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(word_pairs(batch.column(0).to_pylist())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(n)], names=["word", "n"])

    held = texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = texts.count()
    used = held.where(F.col("n").between(3, max(3, total / 3)) & (F.col("word") != xxhash.xxh32_intdigest(b"")))
    found = sorted(used.orderBy(F.desc("n"), "word").limit(most_words).select("word", "n").collect())
    return np.array([r.word for r in found], np.uint32), np.log((total + 1) / np.array([r.n for r in found], float))


def sum_by_topic(texts: DataFrame, scores: np.ndarray, belong: Callable[[np.ndarray], np.ndarray],
                 rarity: np.ndarray | None = None) -> np.ndarray:
    """For each word, and last for whole texts, the sum over all texts by topic.

    A text's words add up their ``scores`` by topic. ``belong`` turns these totals into the text's share in
    each topic, with which its words then count there. With ``rarity``, words count by it and by the logarithm of
    their number, and all texts have length one.
    """
    size, topics = scores.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics, size + 1))
        for batch in batches:
            own = batch.column(0).to_pylist()
            text, word, n = word_pairs(own)
            word = word.astype(np.intp)
            if rarity is not None:
                n = np.log1p(n) * rarity[word]
                n /= np.sqrt(np.bincount(text, n ** 2, len(own)))[text]
            shares = belong(np.stack([np.bincount(text, n * s[word], len(own)) for s in scores.T.copy()]))
            for total, share in zip(sums, shares):
                at = slice(None) if share.all() else np.flatnonzero(share[text])
                total[:size] += np.bincount(word[at], n[at] * share[text[at]], size)
                total[size] += share.sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(topics), pa.int32()), pa.array([t.tobytes() for t in sums])],
                                         names=["topic", "sums"])

    def added(key: tuple, parts: pa.Table) -> pa.Table:
        total = np.zeros(size + 1)
        for part in parts["sums"]:
            total += np.frombuffer(part.as_py())
        return pa.table({"topic": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    fields = "topic int, sums binary"  # a few tasks read everything, as each one sends sums for all words
    found = (texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, fields)
             .groupBy("topic").applyInArrow(added, fields).collect())
    return np.stack([np.frombuffer(r.sums) for r in sorted(found, key=lambda r: r.topic)], axis=1)


def first_topics(texts: DataFrame, rarity: np.ndarray, topics: int, rounds: int = 5) -> np.ndarray:
    """Scores by word and topic that set texts with different words apart.

    Repeated multiplication finds the directions in which the texts differ most. They are turned so that each
    points to words of its own.
    """
    axes = np.random.default_rng(5).random((len(rarity), topics))
    for _ in range(rounds):
        axes = np.linalg.qr(sum_by_topic(texts, axes, lambda totals: totals, rarity)[:-1])[0]
    rest, chosen = axes.copy(), []
    for _ in range(axes.shape[1]):
        chosen.append(int((rest ** 2).sum(axis=1).argmax()))
        along = rest[chosen[-1]] / max(np.linalg.norm(rest[chosen[-1]]), 1e-300)
        rest -= np.outer(rest @ along, along)
    left, _, right = np.linalg.svd(axes[chosen].T)
    return axes @ left @ right


def belongs_to_one(totals: np.ndarray) -> np.ndarray:
    """Each text belongs to the topic with the highest total."""
    return (totals.argmax(axis=0) == np.arange(len(totals))[:, None]).astype(float)


def fit_topics(counted: DataFrame, words: str, topics: int = 8, most_words: int = 20_000, rounds: int = 40) -> Topics:
    """Learn topics from all texts, given the column ``words`` with their counted words.

    Each topic is a distribution of words, and each text belongs to one; both are found by expectation maximisation,
    which ends when the texts' likelihood no longer grows. The ``most_words`` words that most texts have
    count, except those in over a third of the texts or in fewer than three.
    """
    texts = counted.select(F.col(words).alias("words")).where(F.length("words") > 0)
    known_words, rarity = topic_words(texts, most_words)
    model, topics = Topics(known_words, np.zeros((0, topics), np.float32)), min(topics, len(known_words))
    if not topics:
        return model

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, word, n = word_pairs(batch.column(0).to_pylist())
            at, known = model.number(word)
            ends = PAIR_BYTES * np.cumsum(np.bincount(text[known], minlength=len(batch)))
            raw = np.stack([at[known], n[known]], axis=1).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([raw[a:b] for a, b in zip([0, *ends], ends) if a < b], pa.binary())],
                                             names=["words"])

    path = new_run_dir(counted.sparkSession, "topic-words")
    texts.mapInArrow(numbered, "words binary").write.parquet(path)
    texts = counted.sparkSession.read.parquet(path)
    seen, last = sum_by_topic(texts, first_topics(texts, rarity, topics), belongs_to_one, rarity), -np.inf
    for _ in range(rounds):
        seen, texts_of = seen[:-1] + 0.1, seen[-1]
        scores = np.log(seen / seen.sum(axis=0))
        likelihood = (seen * scores).sum() / seen.sum()
        if likelihood - last < 1e-5 * abs(likelihood):
            break
        last, common = likelihood, np.log(texts_of / texts_of.sum() + 1e-9)[:, None]

        def likely(totals: np.ndarray) -> np.ndarray:
            shares = np.exp(totals + common - (totals + common).max(axis=0))
            return np.where(shares < 1e-6, 0, shares) / shares.sum(axis=0)

        seen = sum_by_topic(texts, scores, likely)
    return Topics(known_words, scores.astype(np.float32))


def learn_topics(docs: DataFrame, topics: int = 8, text: str = "text") -> Topics:
    """Learn topics from all texts of ``docs``; see :func:`fit_topics`."""
    path = new_run_dir(docs.sparkSession, "counted-words")
    docs.select(text_column(F.col(text), COUNTED, word_counter).alias("counted")).write.parquet(path)
    return fit_topics(docs.sparkSession.read.parquet(path), "counted.words", topics)


def text_topic(docs: DataFrame, model: Topics, text: str = "text") -> Column:
    """A struct column with ``n_tokens`` and the ``topic`` whose words fit the whole text best.

    Texts without a word that the topics know have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        count = word_counter()

        def work(texts):
            n_tokens, words = count(texts)
            return [n_tokens, shared.value.closest(words)]
        return work

    return text_column(F.col(text), "n_tokens bigint, topic string", start)


def flattened(tokens: np.ndarray, power: float) -> np.ndarray:
    """Target shares: those of ``tokens``, raised to ``power``."""
    return tokens ** power / max((tokens ** power).sum(), 1e-300)


def mix_chances(cells: DataFrame, source: str, lang: str, topic: str, tokens: str = "n_tokens", power: float = 0.7,
                share: float = 0.25, rounds: int = 200) -> DataFrame:
    """The chance to be drawn for each combination of source, language and topic that has tokens.

    Every source, language and topic has its own target: its share of the tokens,
    raised to ``power`` to flatten them. Each round scales the cells to the targets of
    one column after another. ``share`` is the part of all tokens to draw. It is met at every size of
    the corpus: no cell can give more than it has, so weights above 1 / ``share`` times the mean are trimmed
    every round, and their shortfall goes to the others. :func:`margin_report` shows which targets
    that leaves open. Nulls are the category '(none)'.

    There may be any number of sources: a source's cells are one row of a stored
    table, and only sums by language and topic reach the driver. Tasks
    find the weights again from the factors of all rounds so far.
    """
    spark, folder, most = cells.sparkSession, new_run_dir(cells.sparkSession, "source-mix"), 1 / share
    named = [F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(k)
             for c, k in ((source, "source"), (lang, "lang"), (topic, "topic"))]
    (cells.select(*named, F.col(tokens).cast("double").alias("n")).groupBy("source", "lang", "topic")
     .agg(F.sum("n").alias("n")).where("n > 0").groupBy("source")
     .agg(F.collect_list(F.struct("lang", "topic", "n")).alias("cells")).write.parquet(f"{folder}/cells"))
    stored = spark.read.parquet(f"{folder}/cells").select(
        "source", "cells.lang", "cells.topic", "cells.n", F.expr("aggregate(cells.n, 0D, (a, x) -> a + x)").alias("sum"))
    sums = (stored.select(F.explode(F.arrays_zip("lang", "topic", "n")).alias("c")).groupBy("c.lang", "c.topic")
            .agg(F.sum("c.n").alias("n")).collect())
    langs, topics = sorted({r.lang for r in sums}), sorted({r.topic for r in sums})
    table = np.zeros((len(langs), len(topics)))
    for r in sums:
        table[langs.index(r.lang), topics.index(r.topic)] = r.n
    total = table.sum()
    by_lang, by_topic = (total * flattened(table.sum(axis=a), power) for a in (1, 0))
    unit = total / (stored.agg(F.sum(F.col("sum") ** power)).first()[0] or 1.0)

    def weigh(batch: pa.RecordBatch, factors: list) -> tuple:
        """The cells' sources, languages, topics and tokens, their weights before and after the last round."""
        owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["n"]).to_numpy())
        at = [pc.index_in(batch[c].flatten(), pa.array(names, pa.string())).to_numpy()
              for c, names in (("lang", langs), ("topic", topics))]
        n, wanted = batch["n"].flatten().to_numpy(), unit * batch["sum"].to_numpy() ** power
        before, weights = np.zeros(len(n)), np.ones(len(n))
        for for_lang, for_topic in factors:
            before = weights
            weights = weights * (wanted / np.bincount(owner, n * weights))[owner]
            weights = np.minimum(weights * for_lang[at[0]] * for_topic[at[1]], most)
        return owner, at, n, before, weights, (wanted / np.bincount(owner, n * weights))[owner]

    def margins(factors: list):
        """For each batch, the largest change, all drawn tokens, and sums by language and topic once sources are met."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    _, at, n, before, weights, scale = weigh(batch, factors)
                    sums = np.bincount(at[0] * len(topics) + at[1], n * weights * scale, len(langs) * len(topics))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([np.abs(weights - before).max()]), pa.array([n @ weights]),
                         pa.array([sums.tolist()], pa.list_(pa.float64()))], names=["change", "drawn", "sums"])
        return run

    factors, drawn = [], 1.0
    while total:
        found = stored.mapInArrow(margins(factors), "change double, drawn double, sums array<double>").collect()
        drawn = sum(r.drawn for r in found)
        if len(factors) == rounds or max(r.change for r in found) < 1e-9:
            break
        table = np.sum([r.sums for r in found], axis=0).reshape(len(langs), len(topics))
        for_lang = by_lang / table.sum(axis=1)
        factors.append((for_lang, by_topic / (table * for_lang[:, None]).sum(axis=0)))

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, _, _, _, weights, _ = weigh(batch, factors)
            yield pa.RecordBatch.from_arrays(
                [batch["source"].take(pa.array(owner)), batch["lang"].flatten(), batch["topic"].flatten(),
                 pa.array(np.minimum(weights * share * total / drawn, 1))], names=["source", "lang", "topic", "chance"])

    stored.mapInArrow(chances, "source string, lang string, topic string, chance double").write.parquet(
        f"{folder}/chances")
    return spark.read.parquet(f"{folder}/chances")


def draw(docs: DataFrame, chances: DataFrame, source: str = "source", lang: str = "lang", topic: str = "topic",
         id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """``docs`` with the columns ``probability`` and ``sampled``; existing ones of these names are replaced.

    A document is drawn by a hash of its id, so a repeated run and a lost task
    draw the same ones, and equal ids share their fate. Texts without tokens
    belong to no counted cell and may have probability 0.
    """
    columns = [c for c in docs.columns if c not in ("probability", "sampled")]
    keys = {"_source": source, "_lang": lang, "_topic": topic}
    own = docs.select(*columns, *[F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(k) for k, c in keys.items()])
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chance = F.coalesce("_chance", F.lit(0.0))
    return (own.join(chances.toDF(*keys, "_chance"), list(keys), "left")
            .select(*columns, chance.alias("probability"), (place < chance).alias("sampled")))


def mix_documents(docs: DataFrame, source: str = "source", lang: str = "lang", text: str = "text",
                  id_col: str = "doc_id", topics: int = 8, share: float = 0.25) -> DataFrame:
    """``docs`` with ``n_tokens``, ``topic``, ``probability`` and ``sampled``, mixed to flattened shares.

    Sources, languages and topics that dominate the corpus are drawn more rarely; in all, ``share`` of the tokens
    is drawn. Columns of ``docs`` with these four names are replaced. ``text`` may be a field of a struct.

    The rows are written once with the words of their texts, so that texts are taken apart only once.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "mixed-texts")
    columns = [c for c in docs.columns if c not in ("n_tokens", "topic", "probability", "sampled")]
    docs.select(*columns, text_column(F.col(text), COUNTED, word_counter).alias("_counted")).write.parquet(path)
    counted = spark.read.parquet(path)
    model = spark.sparkContext.broadcast(fit_topics(counted, "_counted.words", topics))
    topic = text_column(F.col("_counted.words"), "topic string", lambda: lambda words: [model.value.closest(words)])
    measured = counted.select(*columns, "_counted.n_tokens", topic["topic"].alias("topic"))
    cells = measured.groupBy(source, lang, "topic").agg(F.sum("n_tokens").alias("n_tokens"))
    return draw(measured, mix_chances(cells, source, lang, "topic", share=share), source, lang, "topic", id_col)


def margin_report(mixed: DataFrame, columns: tuple[str, ...] = ("source", "lang", "topic"),
                  power: float = 0.7) -> DataFrame:
    """(kind, category, tokens, target, drawn): by column and category, the share of tokens before,
    the share aimed at, and the share to expect in the mix."""
    total = Window.partitionBy("kind")
    sums = None
    for kind in columns:
        rows = mixed.groupBy(F.lit(kind).alias("kind"), F.coalesce(F.col(kind).cast("string"), F.lit(NONE)).alias("category")).agg(
            F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("probability")).alias("d"))
        sums = rows if sums is None else sums.unionByName(rows)
    flat = F.pow("n", F.lit(power))
    return sums.select("kind", "category", (F.col("n") / F.sum("n").over(total)).alias("tokens"),
                       (flat / F.sum(flat).over(total)).alias("target"), (F.col("d") / F.sum("d").over(total)).alias("drawn"))
