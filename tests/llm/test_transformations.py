"""Fill-in-the-middle texts and the filter audit against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import pytest

from basketry.llm import fill_in_middle, filter_audit, toxicity
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Made-up texts: odd ones, long ones and some that share passages."""
    rng = random.Random(3)
    words = ["a", "Żółw", "日本語", "don't", "x" * 300, "THE", "é", "end.", "#tag", " ", "🙂"]
    passage = " ".join(rng.choices(words, k=900))
    found = [None, "", " ", "\n\t ", "one", " one", "one ", "a<P>b", "<<S>>", "a < S > b", "y" * 40_000, "ab " * 20_000, "\x1c \x85  "]
    for i in range(120):
        own = "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in rng.choices(words, k=rng.randint(1, 400)))
        found.append(own + passage + own[::-1] if i % 3 == 0 else own.strip() if i % 3 == 1 else own)
    return found


def expected_form(doc: int, text: str) -> tuple:
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_a_split_into_words(spark):
    rows = [(i, t, i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output long")
    out = fill_in_middle.fill_in_middle(docs)
    got = {r.doc_id: r for r in out.withColumn("back", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        r = got[doc]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_form(doc, text or "")
        assert r.back == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_fill_in_middle_of_repeated_rows_and_none(spark):
    schema = "doc_id long, text string"
    rows = fill_in_middle.fill_in_middle(spark.createDataFrame([(None, "a b c"), (7, "a b"), (7, "a b")], schema)).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id == 7}) == 1
    empty = fill_in_middle.fill_in_middle(spark.createDataFrame([], schema))
    assert empty.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"] and not empty.collect()


def test_chunks_are_shared_between_texts_with_the_same_passage():
    rng = random.Random(5)
    passage = " ".join(str(rng.random()) for _ in range(2000)).encode()
    chunks = fill_in_middle.Chunks()
    import numpy as np
    count = []
    for text in (passage, b"another start " * 7 + passage):
        fill_in_middle.CountedText(text, fill_in_middle.chunk_ends(np.frombuffer(text, np.uint8)), 0, chunks)
        count.append(len(chunks.known))
    assert count[1] - count[0] < count[0] / 5


def expected_audit(docs: list[tuple], labels: dict) -> list[tuple]:
    first: dict[str, int] = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    failing = {}
    for doc, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        failing[doc] = {f for f, bad in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", bool(re.search(r"[#$%&*|]", text))),
            ("E", first[text] < doc)) if bad}
    out = []
    for part in {s or "" for _, _, s in docs}:
        own = [d for d, _, s in docs if (s or "") == part]
        rows, shares = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in failing[d]]
                kept = [d for d in left if f not in failing[d]]
                rows.append((part, order, step, f, len(kept), len(gone), sum(f in failing[d] for d in own) - len(gone),
                             sum(failing[d] == {f} for d in own), sum(labels.get(d, (0, 0))[0] == 1 for d in gone),
                             sum(labels.get(d, (0, 0))[1] == 1 for d in gone)))
                shares[f] += len(gone)
                left = kept
        out += [(*r, shares[r[3]]) for r in rows]
    return sorted(out)


def test_filter_audit_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(400)] + ["x" * 90 + str(i) for i in range(3)] + ["日本" * 40, "é", "AB", "Q"]
    pool = texts() + [" ".join(rng.choices(vocabulary, k=rng.randint(150, 320))) for _ in range(60)]
    pool += ["#" + t for t in pool[-9:]] + [" ".join([f"w{i}" for i in range(100)] * n) for n in (2, 3)]
    docs = [(i, rng.choice(pool), rng.choice(["web", "books", "", None])) for i in range(400)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)}
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, fails string").repartition(5)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.filter_audit(frame, marks).collect()))
    assert got == expected_audit(docs, labels)


def test_filter_audit_of_odd_rows(spark):
    schema, marks = "doc_id long, text string, source string", spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(spark.createDataFrame([], schema), marks).count() == 0
    rows = [(None, "same", "s"), (None, "same", "s"), (1, "same", "s"), (1, "same", "s")]
    found = filter_audit.filter_audit(spark.createDataFrame(rows, schema), marks).where("filter_order = 'EABCD' AND step = 1").head()
    assert (found.kept, found.removed, found.good_lost, found.toxic_lost) == (1, 3, 1, 1)


@pytest.mark.parametrize("kinds", [1, 50])
def test_words_are_told_apart_by_their_bytes(monkeypatch, kinds):
    """Even if all hashes agree, no two different words count as one."""
    import numpy as np
    monkeypatch.setattr(filter_audit, "word_hashes", lambda data, starts, lengths: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(" ".join(f"{'long' * 20}{i % kinds}" for i in range(200)).encode(), np.uint8)
    bounds = np.array([0, len(data)])
    _, starts, lengths = filter_audit.transduce(data, bounds)
    assert filter_audit.first_words(data, starts, lengths, np.zeros(len(starts), np.int64)).sum() == kinds


def insulting_corpus(n: int) -> tuple[list[tuple], dict, set]:
    """Made-up texts; a tenth of them hold made-up abusive words, among them in very long texts."""
    rng = random.Random(17)
    common, abuse = [f"w{i}" for i in range(900)], ["snarlbag", "grumphole", "twitnik", "blatherskull"]
    docs, labels, bad = [], {}, set()
    for i in range(n):
        words = rng.choices(common, weights=[1 / (k + 1) for k in range(900)], k=rng.choice([30, 200, 900]))
        if i % 10 == 3:
            bad.add(i)
            for _ in range(len(words) // 30 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(abuse))
        docs.append((i, " ".join(words), 0.0))
        labels[i] = int(i in bad)
    return docs, labels, bad


def test_toxicity_of_held_out_texts(spark):
    docs, labels, bad = insulting_corpus(900)
    docs += [(900, None, 0.0), (901, "", 0.0), (902, " SNARLBAG twitnik ", 0.0), (5, docs[5][1], 0.0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double")
    known = spark.createDataFrame([(i, t) for i, t in labels.items() if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity(frame, known).collect()
    got = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(docs) and all(0 <= s <= 1 for s in got.values())
    held = [i for i in labels if i % 3 == 0]
    assert sum((got[i] >= 0.7) == (i in bad) for i in held) >= 0.99 * len(held)
    assert got[902] >= 0.7 > got[900] == got[901]


@pytest.mark.parametrize("toxic", [0, 1, None])
def test_toxicity_without_both_kinds_of_texts(spark, toxic):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i in range(20)], "doc_id long, toxic int")
    scores = {r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert len(scores) == 1 and (toxic == 1) == (scores.pop() > 0.5)
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0


def test_calibration_rises():
    import numpy as np
    x, y = toxicity.calibration(np.array([0.0, 1, 2, 3]), np.array([1.0, 0, 3, 9]), np.array([10.0, 10, 10, 10]))
    assert (np.diff(y) >= 0).all() and x.tolist() == [0, 1, 2, 2, 3, 3]
