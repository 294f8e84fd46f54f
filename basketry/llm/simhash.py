"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A 64-bit fingerprint is seen as 32 segments of two bits, and its embedding is the
number of set bits in each segment. The Manhattan distance of two embeddings never
exceeds the number of differing bits, so fingerprints ``k`` bits apart have at most
``k`` unequal counts. The counts form eight groups; at least ``8 - k`` whole groups
agree, and every choice of that many groups is a grid whose cells bring together
all candidates. Within a cell, embeddings are compared first, fingerprints last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.graph import component_labels

from .storage import stored
from .text import document_key, mix, utf8

#: Shingles whose bits are added up at a time; cell entries that one task compares.
PIECE, CELL_ROWS = 1 << 17, 2_000_000
_PAIRS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([words])
    else:
        grams = zip(*(words[i:] for i in range(shingle)), strict=False)
    digest, ones, n = xxhash.xxh64_digest, np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for first in range(0, n, PIECE):
        found = b"".join([digest(b" ".join(g), 42) for _, g in zip(range(min(PIECE, n - first)), grams, strict=False)])
        bits = np.unpackbits(np.frombuffer(found, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp`` of every document's whole text. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(run, "doc_id long, fp long")


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, packed two bits each."""
    return fp - ((fp >> np.uint64(1)) & _PAIRS)


def _near(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Which fingerprints differ in at most ``most`` bits; the bound on their counts rules most out."""
    x, y = segment_counts(a), segment_counts(b)
    # A segment's counts (0, 1, 2) differ by 2 where their XOR is 10, by 1 where its low bit is set.
    gap = x ^ y
    apart = np.bitwise_count(gap & _PAIRS).astype(np.int16) + 2 * np.bitwise_count((gap >> np.uint64(1)) & ~gap & _PAIRS)
    near = apart <= most
    near[near] = np.bitwise_count(np.broadcast_to(a ^ b, near.shape)[near]) <= most
    return near


def _cell_links(fps: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one large cell into its components: fewer than fingerprints."""
    left, links = fps, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(left, at, most)
            links += [(at, x) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """``src, dst``: links between distinct fingerprints at most ``max_bits`` apart.

    Cells of up to eight fingerprints give all their links, larger ones as many as join
    the same fingerprints, so a crowd of near copies costs no square of its size.
    ``fps`` holds distinct ``fp``.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7")
    grids = [sum(0xFF << 8 * g for g in groups) for groups in combinations(range(8), 8 - max_bits)]
    names = mix(np.arange(1, len(grids) + 1, dtype=np.uint64))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(fp, len(fp) // 4096 + 1):
                own = segment_counts(part)[:, None] & np.array(grids, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(mix(own ^ names).ravel().view(np.int64)),
                                                  pa.array(np.repeat(part, len(grids)).view(np.int64))], names=["cell", "fp"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if not got:
            return
        cell, fp = (np.concatenate(x) for x in zip(*got, strict=True))
        del got
        order = np.argsort(cell)
        cell, fp = cell[order], fp[order].view(np.uint64)
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        size = np.diff(np.r_[first, len(cell)])
        ends = []
        for gap in range(1, 8):
            own = np.repeat((size > gap) & (size <= 8), size)
            at = np.flatnonzero(own[:-gap] & (cell[gap:] == cell[:-gap]))
            at = at[_near(fp[at], fp[at + gap], max_bits)]
            ends.append(np.stack([fp[at], fp[at + gap]]))
        for i in np.flatnonzero(size > 8):
            found = _cell_links(fp[first[i]:first[i] + size[i]], max_bits)
            if found:
                ends.append(np.array(found, np.uint64).T)
        ends = np.unique(np.concatenate(ends, axis=1), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["src", "dst"])

    parts = fps.count() * len(grids) // CELL_ROWS + 1
    return (fps.select("fp").mapInArrow(cells, "cell long, fp long").repartition(parts, "cell")
            .mapInArrow(links, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    The component is the smallest ``doc_id`` that links of at most ``max_bits``
    differing bits reach. Texts without words, NULL included, have fingerprint zero
    and link like any other. Equal fingerprints count as one node, however many
    documents share it.
    """
    fps = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    label = component_labels(fingerprint_links(nodes, max_bits)).withColumnRenamed("node", "fp")
    nodes = nodes.join(label, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    low = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    return (fps.join(nodes.join(low, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, columns unchanged.

    Documents with a NULL ``doc_id`` come after the others: one stays if its group has no other.
    """
    columns = docs.columns
    kept = stored(near_duplicates(docs.select(document_key().alias("doc_id"), "text"), shingle, max_bits).where("doc_id = component_id")
                  .groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")), "kept-documents")
    # Hashing the ids spares a sort of the texts, and the plan stays the same at every size.
    docs = docs.withColumn("_key", document_key()).join(
        kept.select(F.col("doc_id").alias("_key")).hint("shuffle_hash"), "_key", "left_semi")
    # Only repeated rows of one document need a pass that holds whole rows together.
    return (docs.dropDuplicates(["_key"]) if kept.where("rows > 1").limit(1).count() else docs).select(*columns)
