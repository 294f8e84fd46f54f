"""How quality filters overlap: what each removes in every order in which they can run.

A finite-state transducer reads each text once. From a table of states and byte classes it
tells where words open and close and which bytes are capitals, symbols or first of a
character; every byte class leads to one state from wherever it is read, so a whole slice
of texts goes through the table at once. The words go into a hash table that compares bytes
before it takes two words for one. What is left of a document is the set of filters it fails,
and all orders are worked out from the number of documents with each set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import mix, slices, utf8, word_hashes

#: A fails short texts, B repetitive ones, C shouting, D symbols and E copies of earlier texts.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
SYMBOLS = b"#$%&*|"

#: Byte classes, the state each leads to, and what is told on the way from each state.
BLANK, LETTER, INNER, CAPITAL, SYMBOL = range(5)
BETWEEN, WITHIN = 0, 1
CLASS = np.full(256, LETTER, np.uint8)
CLASS[[32, *range(9, 14)]] = BLANK
CLASS[0x80:0xC0] = INNER
CLASS[65:91] = CAPITAL
CLASS[list(SYMBOLS)] = SYMBOL
NEXT = np.array([BETWEEN, WITHIN, WITHIN, WITHIN, WITHIN], np.uint8)
OPENS, CLOSES, CHARACTER, UPPER, MARK = 1, 2, 4, 8, 16
TOLD = np.array([[CHARACTER, OPENS | CHARACTER, OPENS, OPENS | CHARACTER | UPPER, OPENS | CHARACTER | MARK],
                 [CHARACTER | CLOSES, CHARACTER, 0, CHARACTER | UPPER, CHARACTER | MARK]], np.uint8).ravel()


def transduce(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is told at every byte, and the starts and lengths of all words."""
    kind = CLASS[data]
    after = NEXT[kind]
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = after
    state[bounds] = BETWEEN  # each text starts anew
    told = TOLD[state[:-1] * np.uint8(len(NEXT)) + kind]
    last = bounds[1:][np.diff(bounds) > 0]
    last = last[after[last - 1] == WITHIN]  # words that the end of their text closes
    starts = np.flatnonzero(told & OPENS)
    return told, starts, np.sort(np.r_[np.flatnonzero(told & CLOSES), last]) - starts


def _equal(data: np.ndarray, one: np.ndarray, two: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``one`` on and from ``two`` on are equal for their lengths."""
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    same, left, at = np.ones(len(one), bool), np.arange(len(one)), 0
    while len(left) and at < 64:
        cut = (8 * np.maximum(0, at + 8 - lengths[left])).astype(np.uint64)
        same[left] = (eight[one[left] + at] ^ eight[two[left] + at]) << cut == 0
        at += 8
        left = left[same[left] & (lengths[left] > at)]
    for i in left:
        same[i] = data[one[i]:one[i] + lengths[i]].tobytes() == data[two[i]:two[i] + lengths[i]].tobytes()
    return same


def first_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each word is the first of its kind in its text, by a table that verifies bytes.

    All words are put into the table together. Equal ones probe the same places in the same
    step, so they meet where one of them settles.
    """
    new, left = np.zeros(len(starts), bool), np.arange(len(starts))
    bits = max(1, int(2 * len(starts)).bit_length())
    place = (mix(word_hashes(data, starts, lengths) + owner.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    while len(left):
        free = left[table[place[left]] < 0][::-1]
        table[place[free]] = free  # of words that want the same place the first settles
        there = table[place[left]]
        new[left[there == left]] = True
        same = (owner[there] == owner[left]) & (lengths[there] == lengths[left])
        at = np.flatnonzero(same & (there != left))
        same[at] = _equal(data, starts[there[at]], starts[left[at]], lengths[left[at]])
        left = left[~same]
        place[left] = (place[left] + 1) & (len(table) - 1)
    return new


def text_failures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The filters that each text fails, a bit each, but for copies."""
    told, starts, lengths = transduce(data, bounds)
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)
    new = np.r_[0, np.cumsum(first_words(data, starts, lengths, np.repeat(np.arange(len(words)), words)))]
    count = lambda bit: np.diff(np.searchsorted(np.flatnonzero(told & bit), bounds))
    fails = [words < LEAST_WORDS, 100 * np.diff(new[first]) < LEAST_DISTINCT * words,
             100 * count(UPPER) > MOST_CAPITALS * count(CHARACTER), count(MARK) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails, text_hash`` of every document; ``part`` is its source."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = [text_failures(data, bounds) for _, _, data, bounds in slices(batch.column(2))]
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(fails) if fails else [], pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "part", "fails", "text_hash"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")), utf8("text"))
            .mapInArrow(judge, "doc_id long, part string, fails int, text_hash binary"))


def every_order(counts: pd.DataFrame) -> pd.DataFrame:
    """What each filter does in each order, from one part's documents by the filters they fail."""
    fails = counts["fails"].to_numpy()
    n, good, toxic = (counts[c].to_numpy() for c in ("n", "good", "toxic"))
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            hit, earlier = fails & own > 0, fails & before > 0
            removed = hit & ~earlier
            rows.append((counts["part"].iloc[0], "".join(order), step, name, n[~hit & ~earlier].sum(), n[removed].sum(),
                         n[hit & earlier].sum(), n[fails == own].sum(), good[removed].sum(), toxic[removed].sum()))
            before |= own
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "filter", "kept", "removed", "redundant",
                                      "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    return out


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters and step: what the step's filter keeps and removes.

    ``redundant`` documents fail the filter but are gone before it, ``unique_fails`` fail no
    other one; ``good_lost`` and ``toxic_lost`` are removed documents that ``labels`` calls good
    (``quality`` 1) or toxic. ``shapley`` adds what the filter removes over all orders. A NULL
    text is empty and a NULL source is the empty one. Of equal texts all but the one with the
    smallest id are copies, as are repeated rows; rows without an id come last. A document
    with several labels is good or toxic if one of them says so. An empty table has no rows.
    """
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = stored(failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]), "filter-failures")
    own = ["part", "fails", "good", "toxic"]
    first = (rows.groupBy("text_hash").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", *own)).alias("first"))
             .groupBy(*(F.col(f"first.{c}").alias(c) for c in own)).agg(F.count(F.lit(1)).alias("n")))
    copy = F.col("fails").bitwiseOR(1 << FILTERS.index("E")).alias("fails")
    # Every document counts as a copy, and the first of each text moves over to where it belongs.
    moved = (rows.groupBy(*own).agg(F.count(F.lit(1)).alias("n")).select("part", copy, "good", "toxic", "n")
             .unionByName(first).unionByName(first.select("part", copy, "good", "toxic", (-F.col("n")).alias("n"))))
    number = lambda c: F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c)
    return (moved.groupBy("part", "fails").agg(F.sum("n").alias("n"), number("good"), number("toxic"))
            .groupBy("part").applyInPandas(every_order, "part string, filter_order string, step int, filter string, kept long, removed long, "
                                                        "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"))
