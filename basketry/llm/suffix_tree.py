"""Scoring texts with a probabilistic suffix tree over words.

Every word is a symbol, and so is the end of a text. A context of one to three words stays
in the tree only if what follows it differs enough from what follows its own suffix; there
is no limit to how many stay. Words too rare to give such evidence share one count after
each context. Each text is scored with the longest context kept at every position.

A kept context changes a word's probability by a factor, so a text's score is a sum of
weights: one for each run of words in it that the tree knows. The tree is thus a table of
runs, named by hashes, and texts meet it in a join. Its most frequent rows are looked up
where the text is read, which saves their way through the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import LOWER, mix, slices, summed, utf8, word_hashes, word_spans

#: Words in the longest context; rows of the model that are looked up directly, the rest are joined.
DEPTH, HEAD = 3, 500_000
#: Bits of a hash that number the places of a ``Filter``.
PLACES = 26
#: Evidence, in nats, that a context must give beyond its suffix.
GAIN = 200.0
#: The hash that stands for the end of a text.
END_HASH = np.uint64(0x5BD1E995)


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every token: lower-cased words, then one end per text."""
    data = LOWER[data]
    starts, lengths, first = word_spans(data, bounds)
    at = first[1:] + np.arange(len(first) - 1)  # where each text's end comes
    h = np.full(len(starts) + len(at), END_HASH)
    word = np.ones(len(h), bool)
    word[at] = False
    h[word] = word_hashes(data, starts, lengths)
    return h, np.repeat(np.arange(len(at)), np.diff(np.r_[0, at + 1]))


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each token, by hash, occurs in all texts; ends count too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [summed(_tokens(data, bounds)[0]) for _, _, data, bounds in slices(batch.column(0))]
            if parts:
                word, n = summed(*map(np.concatenate, zip(*parts, strict=True)))
                yield _batch(["word", "n"], word.view(np.int64), n.astype(np.int64))

    return (docs.select(utf8("text").alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _turned(h: np.ndarray) -> np.ndarray:
    return h << np.uint64(1) | h >> np.uint64(63)


def turned(h: Column) -> Column:
    """``_turned`` for a column. A run's hash is that of the run before its last word, turned, xor the last word's."""
    return F.shiftleft(h, 1).bitwiseOR(F.shiftrightunsigned(h, 63))


def _runs(h: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of one word, two and so on, at every token: ``context, short, run, there``.

    ``run`` is the context with the token, ``short`` the same without its first word. An end
    stands before each text; ``there`` is false where a context would reach beyond it.
    """
    place = np.arange(len(h)) - np.searchsorted(owner, owner)
    run = h
    for depth in range(DEPTH):
        context = np.r_[END_HASH, run[:-1]]
        short, run = run, _turned(context) ^ h
        yield context, short, run, place >= depth


class Filter:
    """Tells hashes that are surely not in a column from those that may be; as large for any column."""

    def __init__(self, hashes: DataFrame):
        name = hashes.columns[0]
        place = F.shiftrightunsigned(name, 64 - PLACES)
        rows = (hashes.groupBy(F.shiftright(place, 6).alias("at"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - PLACES}) & 63 as int))")).alias("bits")).toArrow())
        self.bits = np.zeros(1 << PLACES - 6, np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.int64).view(np.uint64)

    def may_have(self, h: np.ndarray) -> np.ndarray:
        place = h >> np.uint64(64 - PLACES)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _merged(run: np.ndarray, n: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Each run once, with the sum of its counts and its other columns."""
    order = np.argsort(run)
    run = run[order]
    first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]][:len(run)])
    return [run[first], np.add.reduceat(n[order], first) if len(run) else n, *(x[order[first]] for x in others)]


def followers(docs: DataFrame, depth: int, common, contexts) -> DataFrame:
    """``short, context, n``: how often each word follows each context of ``depth`` words that may be in ``contexts``.

    ``short`` is the run of the context without its first word and the word that follows. All
    words that are not ``common`` share a row, whose ``short`` is no run's hash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, bounds in slices(batch.column(0)):
                h, owner = _tokens(data, bounds)
                context, short, run, there = next(islice(_runs(h, owner), depth - 1, None))
                at = np.flatnonzero(there & contexts.value.may_have(context))
                known = common.value.may_have(h[at])
                parts.append(_merged(np.where(known, run[at], context[at]), np.ones(len(at), np.int64),
                                     np.where(known, short[at], ~context[at]), context[at]))
            if parts:
                _, n, short, context = _merged(*map(np.concatenate, zip(*parts, strict=True)))
                yield _batch(["short", "context", "n"], short.view(np.int64), context.view(np.int64), n)

    return (docs.select(utf8("text").alias("text")).mapInArrow(count, "short long, context long, n long")
            .repartition("short").groupBy("short", "context").agg(F.sum("n").alias("n")))


def least_count(total: int) -> float:
    """Occurrences without which nothing gives ``GAIN``: n of them give at most ``n * log(total / n)``."""
    return next((n for n in range(1, int(GAIN) + 2) if n < total and n * np.log(total / n) > GAIN), float("inf"))


def tree(train: DataFrame, counts: DataFrame, total: int, distinct: int) -> tuple[DataFrame, Filter, Filter]:
    """``run, n, weight`` of the tree, the words common enough to be told apart, and the contexts kept.

    A context is kept if ``n * KL(next | context, next | suffix)`` exceeds ``GAIN``, or if it is the
    suffix of one that is. After it, a word has the probability ``(n(word) + rest * p(word | suffix)) /
    (n + kinds)``: ``kinds`` counts the different common words seen there, ``rest`` is that and the
    number of rare ones. A run can have two rows, one as a context and one as a word after a context.
    """
    context = train.sparkSession.sparkContext
    least = least_count(total)
    below = counts.where(F.col("n") >= least).select(
        F.col("word").alias("run"), F.lit(0).cast("long").alias("short"), "n", ((F.col("n") + 1) / (total + distinct + 1)).alias("p"))
    words = Filter(below.select("run"))
    common = context.broadcast(words)
    listed = below.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    shorter = F.broadcast(train.sparkSession.createDataFrame([(0, total, total - listed)], "suffix long, every long, every_rare long"))
    levels = []
    for depth in range(1, DEPTH + 1):
        # What ends a text has nothing after it, and never comes up as a context of two words or more.
        frequent = below.where(F.col("n") >= least).select(F.col("run").alias("context"), F.col("short").alias("suffix"))
        found = followers(train, depth, common, context.broadcast(Filter(frequent.select("context"))))
        seen = stored(found.join(below.select(F.col("run").alias("short"), F.col("n").alias("m"), F.col("p").alias("q")), "short", "left"), "followers")
        rare = F.col("m").isNull()
        sums = (seen.groupBy("context").agg(F.sum("n").alias("all"), F.count("m").alias("kinds"),
                                            F.sum(F.when(rare, F.col("n")).otherwise(0)).alias("rare"),
                                            F.sum(F.when(~rare, F.col("n") * F.log(F.col("n") / F.col("m"))).otherwise(0.0)).alias("told"))
                .join(frequent, "context").join(shorter, "suffix"))
        gain = (F.col("told") + F.when(F.col("rare") > 0, F.col("rare") * F.log(F.col("rare") / F.col("every_rare"))).otherwise(0.0)
                + F.col("all") * F.log(F.col("every") / F.col("all")))
        tested = stored(sums.select("context", "suffix", "all", "kinds", "rare", (gain > GAIN).alias("passes")), "contexts")
        shorter = tested.select(F.col("context").alias("suffix"), F.col("all").alias("every"), F.col("rare").alias("every_rare"))
        rest = F.col("kinds") + F.col("rare")
        below = stored(seen.where(~rare).join(tested, "context").select(
            turned(F.col("context").bitwiseXOR(F.col("suffix"))).bitwiseXOR(F.col("short")).alias("run"), "short", "context", "n",
            ((F.col("n") + rest * F.col("q")) / (F.col("all") + F.col("kinds"))).alias("p"),
            F.log10(1 + F.col("n") / (rest * F.col("q"))).alias("weight")), "runs")
        levels.append((tested, below))

    model, kept, needed = [], [], None
    for tested, runs in reversed(levels):
        own = tested.where("passes")
        if needed is not None:
            own = own.unionByName(tested.where(~F.col("passes")).join(needed, "context", "left_semi"))
        own = stored(own, "kept-contexts")
        needed = own.select(F.col("suffix").alias("context"))
        kept.append(own.select("context"))
        rest = F.col("kinds") + F.col("rare")
        model += [own.select(F.col("context").alias("run"), F.col("all").alias("n"), F.log10(rest / (F.col("all") + F.col("kinds"))).alias("weight")),
                  runs.join(own, "context", "left_semi").select("run", "n", "weight")]
    return reduce(DataFrame.unionByName, model), words, Filter(reduce(DataFrame.unionByName, kept))


class Head:
    """Counts of the most frequent words and weights of the most frequent runs."""

    def __init__(self, rows: pa.Table):
        run = rows["run"].to_numpy().astype(np.int64).view(np.uint64)
        self.run, row = np.unique(run, return_inverse=True)
        self.count = np.bincount(row, rows["count"].to_numpy(), len(self.run))
        self.weight = np.bincount(row, rows["weight"].to_numpy(), len(self.run))

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each run is here, its count if it is a word, and its weight."""
        if not len(self.run):
            return np.zeros(len(h), bool), np.zeros(len(h)), np.zeros(len(h))
        at = np.minimum(np.searchsorted(self.run, h), len(self.run) - 1)
        there = self.run[at] == h
        return there, np.where(there, self.count[at], 0), np.where(there, self.weight[at], 0)


def scores(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document's whole text.

    The tree and all counts come from documents where ``training`` holds. ``base_score`` adds
    log10((c + 1) / (N + V + 1)) over the tokens, c being a token's count, N all and V the
    distinct training tokens; ``score`` is the tree's log10 probability. A NULL or empty text
    is one token, the end. Without training documents, every token is unknown. Repeated rows
    are scored alike, each by itself.
    """
    context = docs.sparkSession.sparkContext
    train = docs.where(training).select("text")
    counts = stored(word_counts(train), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()
    runs, words, kept = tree(train, counts, total, distinct)
    model = stored(counts.select(F.col("word").alias("run"), "n", F.col("n").alias("count"), F.lit(0.0).alias("weight"))
                   .unionByName(runs.select("run", "n", F.lit(0).cast("long").alias("count"), "weight")), "suffix-tree")
    # All rows of a run have the same n, so they are looked up together or joined together.
    least = model.select("n").orderBy(F.desc("n")).limit(HEAD).agg(F.coalesce(F.min("n"), F.lit(0))).head()[0]
    head = context.broadcast(Head(model.where(F.col("n") > least).select("run", "count", "weight").toArrow()))
    common, contexts = context.broadcast(words), context.broadcast(kept)

    names = ["run", "doc_id", "text_hash", "n", "copies", "tokens", "known", "base", "tree"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
            for first, end, data, bounds in slices(batch.column(0)):
                h, owner = _tokens(data, bounds)
                able, is_context = common.value.may_have(h), contexts.value.may_have
                runs, of = [h], [owner]
                for before, _, run, there in _runs(h, owner):
                    at = np.flatnonzero(there & able)
                    at = at[is_context(before[at]) | is_context(run[at])]
                    runs.append(run[at])
                    of.append(owner[at])
                run, of = np.concatenate(runs), np.concatenate(of)
                there, n, weight = head.value.find(run)
                add = lambda x, of=of, m=end - first: np.bincount(of, x, m)
                base = np.log10(n + 1.0)
                sums = [np.ones(end - first, np.int64), np.bincount(owner, minlength=end - first),
                        add(n > 0).astype(np.int64), add(base), add(base + weight)]
                # Rare runs travel one by one; each text's own sums travel with one more row.
                rare = np.flatnonzero(~there)
                key = np.lexsort((run[rare], of[rare]))
                of, run = of[rare][key], run[rare][key]
                new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (of[1:] != of[:-1])]) if len(of) else np.empty(0, np.int64)
                times, of, run = np.diff(np.r_[new, len(of)]), of[new], run[new]
                row = np.r_[np.arange(end - first), of]
                filler = mix(hashes[first:end].astype(np.int64).view(np.uint64) ^ np.arange(first, end, dtype=np.uint64))
                blank = np.zeros(len(of), np.int64)
                out = [np.r_[filler, run].view(np.int64), ids[first:end][row], hashes[first:end][row],
                       np.r_[np.zeros(end - first, np.int64), times], *(np.r_[s, blank] for s in sums)]
                yield _batch(names, *out)

    schema = "run long, doc_id long, text_hash long, n long, copies long, tokens long, known long, base double, tree double"
    rows = docs.select(utf8("text").alias("text"), F.col("doc_id").cast("long"),
                       F.xxhash64("text").alias("text_hash")).mapInArrow(score, schema)
    # One row for each run, so that none meets a text's row twice.
    tail = model.where(F.col("n") <= least).groupBy("run").agg(F.sum("count").alias("c"), F.sum("weight").alias("w"))
    rare = F.coalesce("c", F.lit(0))
    each = F.col("n") * F.log10(rare + 1.0)
    sums = (rows.join(tail, "run", "left")
            .groupBy("doc_id", "text_hash")
            .agg(F.sum("copies").alias("copies"), F.sum("tokens").alias("tokens"),
                 F.sum(F.col("known") + F.when(rare > 0, F.col("n")).otherwise(0)).alias("known"),
                 F.sum(F.col("base") + each).alias("base"),
                 F.sum(F.col("tree") + each + F.col("n") * F.coalesce("w", F.lit(0.0))).alias("tree")))
    one = lambda name: F.col(name) / F.col("copies")
    unit = one("tokens") * float(np.log10(total + distinct + 1))
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", one("tokens").cast("long").alias("n_tokens"), one("known").cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (one("base") - unit).alias("base_score"), (one("tree") - unit).alias("score")))
