"""Benchmark passages inside training documents, found despite small edits.

An item may differ from its copy by ``budget`` edits. Cut into ``budget + 1`` pieces, at
least one piece of any such copy is untouched, so exact hits of pieces lead to every
copy. Around each hit the edit distance is computed with Myers' bit-parallel method.
Case, punctuation and white space are ignored on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import kept_rows, utf8

#: One edit is allowed for so many characters, and each piece has at least as many.
PIECE = 16
#: Characters of items that are searched for at once.
BLOCK = 20_000_000
_BREAK = re.compile(r"[\W_]+")
#: Letters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_WORDS = re.compile(f"[{_UNSPACED}]|[^ {_UNSPACED}]+")
_INSIDE = re.compile(f"[^ {_UNSPACED}]{{2}}")


def plain(text: str) -> str:
    return _BREAK.sub(" ", text.lower()).strip()


def identifies(item: str) -> bool:
    """Whether a plain item is a passage: a single short word is part of any text."""
    return len(item) >= PIECE or len(_WORDS.findall(item)) > 1


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of a plain text starts and ends at the edges of words."""
    return not any(_INSIDE.fullmatch(text[max(0, at - 1):at + 1]) for at in (start, end))


def distance_in(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now = every, 0, len(item)
    best = now
    for c in text:
        same = where.get(c, 0)
        x = same | down
        y = ((same & up) + up ^ up) | same
        more, less = down | ~(y | up) & every, up & y
        now += bool(more & top) - bool(less & top)
        best = min(best, now)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | ~(x | more) & every, more & x
    return best


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t) for i, text in items if identifies(t := plain(text))]
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(self.items):
            n = max(1, len(text) // PIECE)
            at = [j * len(text) // n for j in range(n + 1)]
            for a, b in zip(at, at[1:], strict=False):
                found.setdefault(text[a:b], []).append((k, a))
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        if found:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Edits of the best copy in a plain text, by item id."""
        edits, seen = {}, set()
        if not self.items:
            return edits
        for end, (size, places) in self.pieces.iter(text):
            for k, offset in places:
                name, item = self.items[k]
                start, budget = end - size + 1 - offset, max(1, len(item) // PIECE) - 1
                if edits.get(name) == 0 or (k, start) in seen or len(item) < PIECE and not stands_alone(text, start, end + 1):
                    continue
                seen.add((k, start))
                n = 0 if text.startswith(item, max(0, start)) else distance_in(
                    item, text[max(0, start - budget):start + len(item) + budget])
                if n <= budget:
                    edits[name] = min(n, edits.get(name, n))
        return edits


def item_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """``item_id, text`` of all items, in blocks that each hold about ``BLOCK`` characters."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).head()[0] or 0) // BLOCK + 1
    return [items.sparkSession.sparkContext.broadcast(
        [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()])
        for k in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark item that a document's whole text holds.

    ``benchmark`` holds ``item_id, text``. One edit is allowed per 16 characters beyond the
    first 16; shorter items must be there as whole words. Items of a single word under 16
    characters, or with a NULL text, identify nothing. Items are searched in blocks of bounded size, each against all documents. A
    NULL or empty document holds no item; repeated documents are each reported.
    """
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))

    def found(items: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items.value)
            for batch in batches:
                hits = [(doc.as_py(), item, edits) for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                        for item, edits in matcher.find(plain(text.as_py().decode("utf-8", "replace"))).items()]
                yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], kind) for i, kind in
                                                  enumerate((pa.int64(), pa.int64(), pa.int32()))], names=["doc_id", "item_id", "edits"])

        return rows.mapInArrow(search, "doc_id long, item_id long, edits int")

    return reduce(DataFrame.unionByName, map(found, item_blocks(benchmark)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    for items in item_blocks(benchmark):
        def judge(items=items):
            matcher = Matcher(items.value)
            return lambda text: not matcher.find(plain(text.decode("utf-8", "replace")))

        docs = kept_rows(docs, judge)
    return docs
