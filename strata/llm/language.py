"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model over the characters of its
words. N-grams are stored as sorted arrays of 64-bit hashes with their log
probabilities, and looked up by binary search. A text belongs to the language
whose model needs the fewest bits per character.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import WordCache, text_column

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
#: Multiplier of the rolling n-gram hash.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Stands before and after every word.
EDGE = 1


@dataclass
class CharacterModel:
    """By order from 1 up: sorted n-gram hashes with log probabilities, and contexts with back-off weights."""
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    floor: float = 0.0


def _characters(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words with edges around them, and where scored characters stand."""
    padded = [chr(EDGE) * (order - 1) + w + chr(EDGE) for w in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    sizes = np.array([len(p) for p in padded])
    offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return codes, np.flatnonzero(offset >= order - 1)


def _hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 0 to ``order``, the hash of that many characters up to each position."""
    out = [np.zeros(len(codes), np.uint64)]
    for _ in range(order):
        earlier = np.concatenate([np.zeros(1, np.uint64), out[-1][:-1]])
        mixed = (earlier ^ (codes * STEP)) * STEP
        out.append(mixed ^ (mixed >> np.uint64(29)))
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys in a sorted array, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def train_characters(words: dict[str, int], order: int = 4, discount: float = 0.75) -> CharacterModel:
    """An interpolated Kneser-Ney model of words with their counts."""
    codes, scored = _characters(list(words), order)
    weight = np.zeros(len(codes))
    weight[scored] = np.repeat(np.array(list(words.values()), float), [len(w) + 1 for w in words])
    hashes = _hashes(codes, order)
    before = [np.concatenate([np.zeros(1, np.uint64), h[:-1]]) for h in hashes]

    levels = {}
    places, counts = scored, weight[scored]
    for n in range(order, 0, -1):
        keys, first, member = np.unique(hashes[n][places], return_index=True, return_inverse=True)
        levels[n] = (keys, places[first], np.bincount(member, counts))
        places, counts = places[first], np.ones(len(first))  # lower orders count different left neighbours

    model = CharacterModel(floor=-np.log(len(levels[1][0]) + 1.0))
    for n in range(1, order + 1):
        keys, at, found = levels[n]
        contexts, member = np.unique(before[n - 1][at] if n > 1 else np.zeros(len(at), np.uint64),
                                     return_inverse=True)
        total = np.bincount(member, found)
        backoff = np.log(np.minimum(discount * np.bincount(member) / total, 1.0))
        lower = score_characters(model, [h[at] for h in hashes], [b[at] for b in before], n - 1)
        probability = np.maximum(found - discount, 0.0) / total[member] + np.exp(backoff[member] + lower)
        model.grams.append((keys, np.log(probability)))
        model.contexts.append((contexts, backoff))
    return model


def score_characters(model: CharacterModel, hashes: list[np.ndarray], before: list[np.ndarray],
                     order: int) -> np.ndarray:
    """Log probabilities of characters, from the longest known n-gram that ends at each."""
    result = np.zeros(len(hashes[0]))
    rest = np.arange(len(result))
    for n in range(order, 0, -1):
        keys, logs = model.grams[n - 1]
        at, known = _find(keys, hashes[n][rest])
        result[rest[known]] += logs[at[known]]
        rest = rest[~known]
        contexts, backoff = model.contexts[n - 1]
        at, known = _find(contexts, before[n - 1][rest] if n > 1 else np.zeros(len(rest), np.uint64))
        result[rest[known]] += backoff[at[known]]
    result[rest] += model.floor
    return result


@dataclass(frozen=True)
class LanguageModels:
    """Models by language, and the loss per character above which a text is none of them."""
    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float] = field(default_factory=dict)

    def word_losses(self, chunks: list[bytes]) -> list[bytes]:
        """For each chunk of text, the loss in every language, then its number of characters."""
        found = [LETTERS.findall(c.decode().lower()) for c in chunks]
        words = [w for f in found for w in f]
        table = np.zeros((len(chunks), len(self.models) + 1))
        if words:
            codes, scored = _characters(words, self.order)
            hashes = _hashes(codes, self.order)
            before = [np.concatenate([np.zeros(1, np.uint64), h[:-1]])[scored] for h in hashes]
            hashes = [h[scored] for h in hashes]
            sizes = np.array([len(w) + 1 for w in words])
            owner = np.repeat(np.repeat(np.arange(len(chunks)), [len(f) for f in found]), sizes)
            for i, model in enumerate(self.models.values()):
                table[:, i] = -np.bincount(owner, score_characters(model, hashes, before, self.order), len(chunks))
            table[:, -1] = np.bincount(owner, minlength=len(chunks))
        return [row.tobytes() for row in table]


def predict_language(docs: DataFrame, models: LanguageModels, text: str = "text", evidence: int = 20) -> Column:
    """A struct column: ``lang``, ``score``, ``loss`` per character, and ``accepted``.

    ``lang`` is the language with the lowest loss, the first by name on a tie,
    and 'und' with score 0 if the text is null or has no letter, or if there are
    no models. ``score`` is the probability of that language given ``evidence``
    characters of the text's average kind. ``accepted`` is false where the loss is
    above the language's calibrated limit: the text is then likely in none of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        own = shared.value
        names, cache = list(own.models), WordCache(own.word_losses)

        def one(row: bytes) -> tuple[str, float, float | None, bool]:
            sums = np.frombuffer(row).reshape(-1, len(names) + 1).sum(axis=0)
            if not names or not sums[-1]:
                return UNKNOWN, 0.0, None, False
            losses = sums[:-1] / sums[-1]
            best = int(losses.argmin())
            score = 1.0 / np.exp(evidence * (losses[best] - losses)).sum()
            return names[best], float(score), float(losses[best]), bool(
                losses[best] <= own.limits.get(names[best], np.inf))

        return lambda texts: list(zip(*[one(r) for r in cache.joined(texts)])) or [[], [], [], []]

    return text_column(F.col(text), "lang string, score double, loss double, accepted boolean", start)


def train_languages(docs: DataFrame, texts_per_language: int = 1500, order: int = 4, kept: float = 0.995,
                    id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn from about ``texts_per_language`` texts of each language, chosen by a hash of their ids.

    Rows with a null text, language or id are left out. The sample's distinct
    words travel to the driver. The limit of each language is the loss that the
    share ``kept`` of its texts stays under when each half of the sample is judged by
    models of the other half. A language with texts in one half only has no limit.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels(order, {})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20)) / share[F.col("lang")]
    sample = known.withColumn("place", place).where("place < 1").withColumn("half", (F.col("place") < 0.5).cast("int"))
    letters = F.split(F.lower("text"), r"[^\p{L}]+")
    counts = (sample.select("lang", "half", F.explode(letters).alias("word")).where("word <> ''")
              .groupBy("lang", "half", "word").agg(F.count("*").alias("n")).collect())
    counts.sort(key=lambda r: (r.lang, r.word))

    def learned(*halves: int) -> LanguageModels:
        words: dict[str, Counter] = {}
        for r in counts:
            if r.half in halves:
                words.setdefault(r.lang, Counter())[r.word] += r.n
        return LanguageModels(order, {k: train_characters(w, order) for k, w in words.items()})

    judged = [sample.where(F.col("half") != half).select("lang", predict_language(sample, learned(half)).alias("p"))
              for half in (0, 1)]
    losses = (judged[0].unionByName(judged[1]).where("lang = p.lang").groupBy("lang")
              .agg(F.percentile_approx("p.loss", kept, 1000).alias("limit")))
    return LanguageModels(order, learned(0, 1).models, {r.lang: r.limit for r in losses.collect()})
