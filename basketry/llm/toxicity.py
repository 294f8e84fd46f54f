"""Toxicity of texts, by Kneser-Ney models of toxic and of ordinary ones.

An expression is a word, or a word after another. Each class has its own probabilities for
the expressions whose counts differ clearly between the classes; all others back off to
probabilities that both classes share, so rare words speak for neither. A text's score is how
much likelier the toxic model makes it than the ordinary one, per word, turned into a
probability by labelled texts that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import LOWER, mix, slices, utf8, word_hashes, word_spans

#: Most labelled texts that the models are fitted on (about), and most expressions they keep.
SAMPLE, EXPRESSIONS = 500_000, 1 << 18
#: Evidence, in nats, that makes an expression typical of a class; texts that must hold a pair of words.
GAIN, TEXTS = 8.0, 5
#: Expressions that a task gathers before it hands on their counts.
HELD = 4_000_000
#: What Kneser-Ney smoothing takes off every count.
DISCOUNT = 0.75
#: One labelled text in so many turns scores into probabilities; steps a score is rounded to for that, and their limits.
HELD_BACK, STEP, LIMITS = 4, 0.001, (-1000, 3000)
_START = np.uint64(0x9F3B2C1D)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, of the one before it, and the number of its text."""
    data = LOWER[data]
    starts, lengths, first = word_spans(data, bounds)
    word = word_hashes(data, starts, lengths)
    before = np.r_[_START, word[:-1]][:len(word)]
    before[first[:-1][np.diff(first) > 0]] = _START
    return word, before, np.repeat(np.arange(len(bounds) - 1), np.diff(first))


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a word after another; nothing before a word leaves the word's own."""
    return np.where(before == 0, word, mix(before) ^ word)


def expression_counts(texts: DataFrame) -> DataFrame:
    """``before, word, ordinary, toxic``: how many texts of each class hold the word after ``before``, or at all where that is 0."""
    def merged(parts: list[tuple]) -> pa.RecordBatch:
        before, word, *n = map(np.concatenate, zip(*parts, strict=True))
        _, first, row = np.unique(_pair(before, word), return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(x[first].view(np.int64)) for x in (before, word)] + [pa.array(np.bincount(row, x, len(first)).astype(np.int64)) for x in n],
            names=["before", "word", "ordinary", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for start, end, data, bounds in slices(batch.column(0)):
                word, before, owner = _words(data, bounds)
                word, before, owner = np.r_[word, word], np.r_[np.zeros_like(before), before], np.r_[owner, owner]
                once = np.unique(_pair(before, word) ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                of = toxic[start:end][owner[once]]
                parts.append((before[once], word[once], of == 0, of == 1))
                if sum(len(p[0]) for p in parts) > HELD:
                    yield merged(parts)
                    parts = []
        if parts:
            yield merged(parts)

    return (texts.select(utf8("text"), F.col("toxic").cast("int")).mapInArrow(count, "before long, word long, ordinary long, toxic long")
            .groupBy("before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def _evidence(n: tuple[str, str], total: tuple[Column, Column]) -> Column:
    """How much likelier, in nats, two counts are with a share for each class than with one for both."""
    share = (F.col(n[0]) + F.col(n[1])) / (total[0] + total[1])
    return sum(F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (t * share))).otherwise(0.0) for k, t in zip(n, total, strict=True))


def _discounted(n: str, rest: Column, lower: Column, total: Column) -> Column:
    """A class's probability of an expression; ``rest`` counts the kinds that the discount was taken from."""
    return (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + DISCOUNT * rest * lower) / total


def typical_expressions(texts: DataFrame) -> DataFrame:
    """``before, word, weight, gain`` of the expressions that tell the classes apart.

    ``weight`` is the logarithm of the toxic over the ordinary probability. A word counts as often as
    it occurs in different texts or after different words, whichever is less: neither long texts
    nor copies make it typical.
    """
    counts = stored(expression_counts(texts), "expression-counts")
    alone, after = F.col("before") == 0, F.col("before") != 0
    seen = lambda c: F.least(F.sum(F.when(alone, F.col(c)).otherwise(0)), F.count(F.when(after & (F.col(c) > 0), 1))).alias(c)
    words = stored(counts.groupBy("word").agg(seen("ordinary"), seen("toxic"), F.count(F.when(after, 1)).alias("shared")), "word-classes")
    classes = ("ordinary", "toxic")
    sums = words.agg(*(F.sum(c).cast("double") for c in (*classes, "shared")), *(F.count(F.when(F.col(c) > 0, 1)) for c in classes)).head()
    n, shared, kinds = sums[:2], F.col("shared") / (sums[2] or 1.0), sums[3:]
    if not all(n):
        return words.select(F.lit(0).cast("long").alias("before"), "word", F.lit(0.0).alias("weight"), F.lit(0.0).alias("gain")).limit(0)
    total = tuple(map(F.lit, n))
    own = [_discounted(c, F.lit(k), shared, t) for c, k, t in zip(classes, kinds, total, strict=True)]
    words = words.withColumn("gain", _evidence(classes, total))
    clear = F.col("gain") > GAIN
    words = words.select("word", "gain", *(F.when(clear, p).otherwise(shared).alias(f"p_{c}") for c, p in zip(classes, own, strict=True)))
    before = (counts.where(after).groupBy("before")
              .agg(*(F.sum(c).alias(f"all_{c}") for c in classes), *(F.count(F.when(F.col(c) > 0, 1)).alias(f"kinds_{c}") for c in classes)))
    pairs = (counts.where(after & (F.col("ordinary") + F.col("toxic") >= TEXTS)).join(before.where("all_ordinary > 0 AND all_toxic > 0"), "before")
             .withColumn("gain", _evidence(classes, (F.col("all_ordinary"), F.col("all_toxic")))).where(clear)
             .join(words.drop("gain"), "word"))
    weight = lambda p: F.log(p[1] / p[0]).alias("weight")
    return (words.where(clear).select(F.lit(0).cast("long").alias("before"), "word", weight([F.col(f"p_{c}") for c in classes]), "gain")
            .unionByName(pairs.select("before", "word", weight([_discounted(c, F.col(f"kinds_{c}"), F.col(f"p_{c}"), F.col(f"all_{c}")) for c in classes]), "gain")))


class Weights:
    """Looks up what each expression of a text says."""

    def __init__(self, rows: pa.Table):
        name = _pair(*(rows[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("before", "word")))
        order = np.argsort(name)
        self.name, self.weight = name[order], rows["weight"].to_numpy()[order]
        self.some = np.zeros(1 << 20, bool)
        self.some[self.name >> np.uint64(44)] = True

    def of(self, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which expressions are known, and their weights."""
        at = np.flatnonzero(self.some[name >> np.uint64(44)])
        row = np.searchsorted(self.name, name[at])
        there = self.name[np.minimum(row, len(self.name) - 1)] == name[at] if len(at) else np.empty(0, bool)
        return at[there], self.weight[row[there]]

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: log of the toxic over the ordinary probability, divided by its tokens (words and one end)."""
        word, before, owner = _words(data, bounds)
        said = np.zeros(len(word))
        for name in (word, _pair(before, word)):  # a known pair of words replaces its second one
            at, weight = self.of(name)
            said[at] = weight
        texts = len(bounds) - 1
        return np.bincount(owner, said, texts) / (np.bincount(owner, minlength=texts) + 1)


def _scored(rows: DataFrame, weights, carried: str, knots: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``carried, score`` of ``carried`` and ``text``; with ``knots`` the score is read from the line through them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [weights.value.score(data, bounds) for _, _, data, bounds in slices(batch.column(1))]
            scores = np.concatenate(parts) if parts else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.interp(scores, *knots) if knots else scores)], names=[carried, "score"])

    return rows.select(F.col(carried).cast("long"), utf8("text")).mapInArrow(score, f"{carried} long, score double")


def calibration(scores: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a rising curve from scores to the share of toxic texts, by pooling neighbours that would fall."""
    blocks: list[tuple] = []
    for x, t, k in zip(scores.tolist(), toxic.tolist(), n.tolist(), strict=True):
        blocks.append((x, x, t, k))
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, more, texts = blocks.pop()
            blocks[-1] = (blocks[-1][0], last, blocks[-1][2] + more, blocks[-1][3] + texts)
    if not blocks:
        return np.zeros(1), np.zeros(1)
    first, last, t, k = np.array(blocks).T
    share = np.maximum.accumulate((t + t.sum() / k.sum()) / (k + 1))
    return np.column_stack([first, last]).ravel(), np.repeat(share, 2)


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, score`` of every document's whole text: how likely ``labels`` would call it toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0) of the texts to learn from; of very many, about
    ``sample`` are taken by a hash of their id, which bounds what is sent to all tasks. NULL labels teach nothing;
    of several for one document the highest counts. Empty and NULL texts get the score of texts
    that say nothing. Without toxic and ordinary texts to learn from, all scores are equal: the
    share of toxic ones seen, or 0. Repeated rows are scored alike; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    share = min(1.0, sample / max(1, labels.count()))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    some = labels.where(part < int(1_000_000 * share)).select(F.col("doc_id").alias("_id"), "toxic", (part % HELD_BACK == 0).alias("held_back"))
    taught = docs.select(F.col("doc_id").cast("long").alias("_id"), "text").join(F.broadcast(some), "_id")
    rows = typical_expressions(taught.where("NOT held_back")).orderBy(F.desc("gain"), "before", "word").limit(EXPRESSIONS)
    weights = context.broadcast(Weights(rows.select("before", "word", "weight").toArrow()))
    low, high = LIMITS
    step = F.greatest(F.lit(low), F.least(F.lit(high), F.round(F.col("score") / STEP))).cast("int").alias("step")
    seen = (_scored(taught.where("held_back"), weights, "toxic").groupBy(step).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
            .orderBy("step").toPandas())
    knots = calibration(seen["step"].to_numpy(float) * STEP, seen["toxic"].to_numpy(float), seen["n"].to_numpy(float))
    return _scored(docs, weights, "doc_id", knots)

