"""Corpus operators on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import (decontamination, kd_shards, language, mixing, personal_data, repeats,
                          simhash, suffix_tree, token_counts, vectors)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, n string, word string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "ri", "mo", "ne", "lu", "so"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    passage = prose(99, 30)
    rows = [prose(i, 60) for i in range(12)]
    rows += [rows[3], rows[3], rows[4] + " end", passage, f"{prose(50, 25)} {passage} {prose(51, 25)}",
             f"{passage} {passage}", "a " * 70, "a " * 45 + "b " * 30, "a b " * 40, "x" * 3000, None, "", " \t\n", "one",
             "mo\x0bne\x0cta ri\x1cso", "ÄÖ éa <|endoftext|> 日本 \U0001F600", prose(7, 9000), "12 34 !!"]
    return [(i, t, ["en", None, "de"][i % 3], ["s1", None, "s2"][i % 3], 7, 8, "n", "w") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).persist()


def words(text) -> list[bytes]:
    return (text or "").encode().split()


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("size", [8, 20])
def test_repeats_match_a_scan_of_all_windows(docs, texts, size):
    seen, expected = set(), {}
    for i, text, *_ in texts:
        w = words(text)
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - size + 1):
            window = tuple(w[k:k + size])
            gone[k:k + size] |= window in seen
            seen.add(window)
        expected[i] = (len(w), int(gone.sum()), b" ".join(x for x, g in zip(w, gone, strict=True) if not g))
    got = {i: (n, m, bytes(kept)) for i, (n, m, kept) in by_id(repeats.without_repeats(docs, size)).items()}
    assert got == expected
    assert sum(m for _, m, _ in got.values()) > 200


def test_repeats_of_rows_that_share_an_id_stay(spark):
    text = prose(1, 30)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(rows).collect()) == [(0, 30), (1, 0), (1, 0)]


def test_fingerprint_groups_match_all_pairs(docs, texts):
    import xxhash
    fps = {}
    for i, text, *_ in texts:
        w = [re.sub(b"[A-Z]", lambda m: m.group().lower(), x) for x in words(text)]
        grams = [b" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        fps[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    low = {i: i for i in fps}
    for _ in fps:
        low = {i: min(low[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 4) for i in fps}
    assert by_id(simhash.near_duplicates(docs)) == {i: (f"{fps[i]:016x}", low[i]) for i in fps}
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_links_of_fingerprints_in_crowded_cells(spark):
    r = random.Random(5)
    base = [r.getrandbits(64) for _ in range(40)]
    fps = {b ^ sum(1 << k for k in r.sample(range(64), r.randint(0, 5))) for b in base for _ in range(40)}
    signed = [x - (1 << 64) if x >> 63 else x for x in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)

    def groups(pairs):
        low = {x: x for x in signed}

        def root(x):
            while low[x] != x:
                x = low[x]
            return x
        for a, b in pairs:
            a, b = root(a), root(b)
            low[max(a, b)] = min(a, b)
        return {x: root(x) for x in signed}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups(links) == groups(near)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the public vocabularies in TOKENIZER_DIR")
def test_token_counts_match_the_tokenizer_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    expected = {}
    for i, text, *_ in texts:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i] = (len((text or "").encode()), n, n > 512)
    assert by_id(token_counts.token_counts(docs, VOCABULARY)) == expected


def test_mix_meets_targets(spark):
    r = random.Random(3)
    rows = [(i, "w " * r.randint(1, 40), r.choice(["a", "b", "c", None, "é"])) for i in range(3000)] + [(3000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.select("doc_id", "source", mixing.n_words().alias("size"))
    plan = mixing.source_plan(sizes)
    own = Counter()
    for _, text, source in rows:
        own[source] += len(words(text))
    order = sorted(own, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), 1.5 * sum(own.values()), set(order)
    while left > 1e-6 and free:  # share out, cap, share the excess again
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in sorted(free, key=str):
            target[s] += share * weight[s]
            if target[s] >= 2 * own[s]:
                left += target[s] - 2 * own[s]
                target[s] = 2.0 * own[s]
                free.discard(s)
    got = {p.source: p.target for p in plan.collect()}
    assert got == pytest.approx(target)
    taken, mix = Counter(), mixing.mixed(docs, plan)
    assert mix.columns == docs.columns
    times = Counter(r.doc_id for r in mix.collect())
    for i, text, source in rows:
        assert times[i] <= 2
        taken[source] += times[i] * len(words(text))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 40 for s in order)
    assert times == Counter(r.doc_id for r in mixing.mixed(docs.repartition(7), plan).collect())


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ta", "ri", "mo"], "bb": ["ing", "the", "wh"], "cc": ["ción", "ñe", "os"]}
    r = random.Random(2)
    rows = [(i, " ".join(r.choice(s) + r.choice(s) for _ in range(r.randint(3, 60))), k)
            for i, (k, s) in enumerate(list(syllables.items()) * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "aa"), (902, "tari", None)],
                                 "doc_id long, text string, lang string")
    held_out = language.fold(4) == 2
    assert {r[0] for r in docs.where(held_out).select("doc_id").collect()} == {i for i in [*range(300), 900, 901, 902] if zlib.crc32(str(i).encode()) % 4 == 2}
    profiles = language.language_profiles(docs.where(~held_out))
    got = by_id(language.languages(docs, profiles))
    assert sum(got[i][0] == k for i, _, k in rows) >= 298
    assert got[900] == got[901] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())
    assert by_id(language.languages(docs, {}))[0] == ("und", 0.0)
    kept = language.with_known_language(docs.withColumn("lang", F.lit(None).cast("string")), profiles)
    assert {r.doc_id: r.lang for r in kept.collect()} == {r.doc_id: r.lang_pred for r in language.languages(docs, profiles).where("lang_pred <> 'und'").collect()}
    kept = language.with_known_language(docs, profiles)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(got) - {900, 901}


def test_edit_distance_matches_the_full_table():
    r = random.Random(4)
    for _ in range(200):
        a, b = ("".join(r.choice("abc") for _ in range(r.randint(1, n))) for n in (12, 30))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.distance_in(a, b) == min(row)


def test_edited_benchmark_passages_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)] + [(50, None), (51, "short"), (0, prose(100, 30))]
    edited = items[2][1].replace(" ", ",\n", 9)
    edited = edited[:40] + "XY" + edited[41:90] + edited[92:]
    rows = [(0, f"{prose(1, 50)} {items[1][1].upper()} {prose(2, 50)}"), (1, f"{prose(3, 9)} {edited}"),
            (2, prose(4, 500)), (3, None), (4, ""), (5, "short " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 2)} and found[0, 1] == 0 < found[1, 2] <= 5
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_have_equal_bytes(spark, shards):
    r = random.Random(6)
    rows = [(i, "é" * int(2 ** r.uniform(0, 8)), r.choice(["a", "b", None]), "en") for i in range(4000)] + [(i, "same", "a", None) for i in range(4000, 5000)]
    docs = spark.createDataFrame([*rows, (6000, None, None, None)], "doc_id long, text string, source string, lang string")
    got = kd_shards.shard_assignment(docs, shards).collect()
    size = Counter()
    for g in got:
        size[g.shard] += g.size
    assert len(got) == 5001 and set(size) == set(range(shards))
    assert max(size.values()) - min(size.values()) <= 5 * 513
    for k in range(shards):
        slots = sorted(g.slot for g in got if g.shard == k)
        assert slots == list(range(len(slots)))
    text = {i: t for i, t, *_ in rows} | {6000: ""}
    assert all((g.size, g.text_crc32, g.law, g.grown_shard) == (len(text[g.doc_id].encode()) + 1, zlib.crc32(text[g.doc_id].encode()), "bytes", None)
               for g in got)
    weight = Counter()
    for d in kd_shards.kd_sharded(docs, shards).collect():
        weight[d.shard] += len((d.text or "").encode()) + 1
    assert set(weight) == set(range(shards)) and max(weight.values()) - min(weight.values()) <= 5 * 513
    # Without equal texts, which only the assignment keeps together, both agree.
    docs = docs.withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.col("doc_id")))
    assert {r.doc_id: r.shard for r in kd_shards.kd_sharded(docs, shards).collect()} == {
        g.doc_id: g.shard for g in kd_shards.shard_assignment(docs, shards).collect()}


def test_near_duplicates_without_an_id(spark):
    rows = [(7, prose(1, 60)), (None, prose(1, 60)), (None, prose(2, 60)), (None, prose(3, 60)), (None, prose(3, 60))]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(7, prose(1, 60)), (0, prose(2, 60)), (0, prose(3, 60))])


def test_more_open_nodes_than_bins_end_with_equal_shards(spark, monkeypatch):
    monkeypatch.setattr(kd_shards, "BINS", 1)
    docs = spark.createDataFrame([(i, "x" * 99, f"s{i % 3}", None) for i in range(640)], "doc_id long, text string, source string, lang string")
    assert {r["count"] for r in kd_shards.kd_sharded(docs, 32).groupBy("shard").count().collect()} == {20}


def test_equal_texts_share_a_shard(spark):
    """Small groups of copies stay together; a group heavier than a fiftieth of a shard is spread, which keeps shards equal."""
    texts = [prose(i % 2500 if i < 5000 else i, 10) for i in range(12_000)] + ["y" * 60] * 2000
    rows = [(i if i % 997 else None, t, f"s{i % 7}", ["en", None][i % 2]) for i, t in enumerate(texts)]
    got = kd_shards.shard_assignment(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 4).collect()
    places: dict = {}
    for r in got:
        places.setdefault(r.text_crc32, set()).add(r.shard)
    assert len(places.pop(zlib.crc32(b"y" * 60))) > 1 and all(len(p) == 1 for p in places.values())
    size = Counter()
    for r in got:
        size[r.shard] += r.size
    assert max(size.values()) < 1.05 * min(size.values())


def test_pipeline_cuts_more_shards_from_more_text(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", 5000)
    docs = spark.createDataFrame([(i, "x" * 99, "a", "en") for i in range(1000)], "doc_id long, text string, source string, lang string")
    sizes = [r["count"] for r in corpus_pipeline.shard(spark, docs, "").groupBy("shard").count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 55


def test_spelled_out_addresses_are_proposed_in_any_case():
    # A made-up address.
    for text in ("ask jane.doe [AT] example [DOT] com", "ask jane.doe (at] example.com"):
        assert [s[:2] for s in personal_data.proposed_spans(text, [])] == [(0, 4)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who is Cato?"), (2, "中国的首都是哪里？"), (3, "who")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So, who is Cato"), (2, "who is Catopher"), (3, "问中国的首都是哪里"), (4, "who")], "doc_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0), (3, 2, 0)]


def test_repeats_in_texts_without_an_id_stay_apart(spark):
    passage = prose(1, 30)
    rows = [(1, passage), (None, f"{prose(2, 300)} {passage}"), (None, prose(3, 40))]
    left = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in left) == [(0, 40, 0), (0, 330, 30), (1, 30, 0)]


# Made-up personal data and credentials.
PRIVATE = ["mail a.b+c@x-y.example.com, or @@ q@z", "at 1.2.3.4 and 999.1.1.1 and 1.2.3.4.5.6.7.8", "pay 4539 1488 0343 6467 now",
           "+1 (988) 555-2485 4539148803436467", "call (988) 555-2485", 'token = "38a6ec953eec92e8f68d7c24ee4c3f71"', "é 日 a@b.co", "+", "0000000000000000",
           "a" * 5000 + "@", "1" * 9000, "x@y.z@w.v", None, "", "no data"]
FIXED = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_matches_its_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE * 3)), "doc_id long, text string")
    got = by_id(personal_data.personal_data(docs))
    for i, text in enumerate(PRIVATE * 3):
        spans = []
        for kind, pattern in FIXED.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == "email" or kind == "phone" and 8 <= len(digits) <= 15 or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == "ip" and all(int(x) <= 255 for x in m.group().split("."))):
                    spans.append(f"{kind}:{m.start()}:{m.end()}")
        counts = tuple(sum(s.startswith(k) for s in spans) for k in FIXED)
        assert got[i][:5] == (*counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        assert set(spans) <= set(got[i][5].split(","))
    assert "secret:9:41" in got[5][5] and got[14][5] == ""


@pytest.mark.parametrize("times", [1, 30, 1000])
def test_numbers_are_cards_by_their_check_digit(times):
    # How often each pattern of votes and shape occurs, for valid numbers and for others.
    good = personal_data.accepted_patterns([("card+00+29", 3 * times), ("card-0--29", times), ("card-00+29", 117 * times), ("card-00-29", 40 * times)])
    assert good == ["card+00+29"]
    assert personal_data.accepted_patterns([("card-00+29", times), ("card-00-29", 4)]) == []


def test_many_matches_in_one_text_take_linear_time():
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000))
    start = time.process_time()
    assert len(personal_data.proposed_spans(text, personal_data.fixed_spans(text))) > 99_000
    assert time.process_time() - start < 60


def test_planted_personal_data_is_found(spark):
    """At least nine of ten made-up addresses, numbers and credentials lie in a span."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card() -> str:
        number = digits(15)
        return next(number + d for d in "0123456789" if personal_data.luhn(number + d))

    kinds = [lambda: f"{prose(rng.random(), 1)}.{digits(2)}@example.org", lambda: f"{prose(rng.random(), 1)} [at] example [dot] org",
             lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), card, lambda: f"+1 (555) 555-{digits(4)}",
             lambda: f'token = "{hashlib.sha1(digits(9).encode()).hexdigest()}"']
    rows, places = [], {}
    for i in range(600):
        item = kinds[i % len(kinds)]()
        before = prose(i, 20) + " "
        rows.append((i, f"{before}{item} {prose(-i, 20)}"))
        places[i] = (len(before), len(before) + len(item))
    got = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    hit = [any(int(a) < places[i][1] and places[i][0] < int(b) for _, a, b in (s.split(":") for s in got[i][5].split(",") if s)) for i in places]
    assert all(sum(hit[k::len(kinds)]) >= 90 for k in range(len(kinds)))


def test_scores_match_counts_and_beat_them(spark):
    rows = [(i, " ".join(["the cat sat", "a dog ran", "zeta%d" % (i % 50)][(i * k) % 3] for k in range(1, 30)).upper()) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "unseen words only"), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: [*words((t or "").lower()), None] for i, t in rows}
    seen = Counter(x for i, t in rows if i not in held_out for x in tokens[i])
    n, v = sum(seen.values()), len(seen)
    got = suffix_tree.scores(docs, language.fold(7) != 2).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(x in seen for x in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in own))
        assert r.score < 0
    assert sum(r.score for r in got if r.doc_id in held_out) > 0.7 * sum(r.base_score for r in got if r.doc_id in held_out)


def test_scores_tell_many_words_and_contexts_apart(spark):
    r = random.Random(5)
    rows = [(i, " ".join(f"key{k} value{k}" for k in r.choices(range(1500), k=900))) for i in range(100)]
    got = suffix_tree.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert len(got) == 100
    # After each of the 1500 keys comes one value, which costs next to nothing.
    assert all(x.score > 0.6 * x.base_score for x in got)


def test_scores_match_a_suffix_tree_in_plain_python(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HEAD", 20)
    r = random.Random(6)
    phrases = ["red cat eats fish", "blue cat sleeps now", "near the fox jumps", "far the fox rests", "dog"] + [f"odd{i} thing" for i in range(90)]
    rows = [(i, " ".join(r.choices(phrases, [9] * 5 + [0.2] * 90, k=40))) for i in range(120)]
    texts = {i: [None, *t.split(), None] for i, t in rows}
    seen = Counter(x for t in texts.values() for x in t[1:])
    n, v = sum(seen.values()), len(seen)
    least = min(k for k in range(1, 200) if k * math.log(n / k) > suffix_tree.GAIN)
    after = {(): Counter(seen)}
    for t in texts.values():
        for i in range(1, len(t)):
            for d in range(1, min(i, 3) + 1):
                after.setdefault(tuple(t[i - d:i]), Counter())[t[i]] += 1

    def pooled(c):
        found = Counter()
        for x, k in after[c].items():
            found[x if seen[x] >= least else "rare"] += k
        return found

    kept = set()
    for c in after:
        if c and after[c].total() >= least:
            own, short = pooled(c), pooled(c[1:])
            if sum(k * math.log(k / own.total() * short.total() / short[x]) for x, k in own.items()) > suffix_tree.GAIN:
                kept |= {c[i:] for i in range(len(c))}
    assert {len(c) for c in kept} == {1, 2, 3}

    def p(x, c):
        if not c:
            return (seen[x] + 1) / (n + v + 1)
        common = {y: k for y, k in after[c].items() if seen[y] >= least}
        rest = len(common) + after[c].total() - sum(common.values())
        return (common.get(x, 0) + rest * p(x, c[1:])) / (after[c].total() + len(common))

    for row in suffix_tree.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect():
        t = texts[row.doc_id]
        longest = [next((c for d in (3, 2, 1) if d <= i and (c := tuple(t[i - d:i])) in kept), ()) for i in range(1, len(t))]
        assert row.score == pytest.approx(sum(math.log10(p(x, c)) for x, c in zip(t[1:], longest, strict=True)))


def test_vector_groups_match_all_pairs(spark):
    r = np.random.default_rng(8)
    centres = r.normal(size=(30, 8))
    flat = [(centres[i % 30] + r.normal(size=8) * 0.12).tolist() for i in range(1500)]
    rows = [(i, v, i % 30 % 4 if i % 7 else None) for i, v in enumerate(flat)]
    rows += [(2000 + i, flat[1], 1) for i in range(40)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [1.0, None], [math.inf, 1.0], [1.0, 2.0], [2.0, 4.0], [1e-30, 2e-30]]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)]
    got = by_id(vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    sound = [(i, np.array(v), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: [] for i, *_ in rows}
    for k in range(4):
        for size in (2, 8):
            own = [(i, v / np.linalg.norm(v)) for i, v, label in sound if label == k and len(v) == size]
            if own:
                ids, unit = np.array([i for i, _ in own]), np.array([v for _, v in own])
                for i, near in zip(ids, unit @ unit.T >= 0.98, strict=True):
                    links[int(i)] = [int(j) for j in ids[near] if j != i]
    low = {i: i for i in links}
    while (new := {i: min([low[i], *(low[j] for j in links[i])]) for i in links}) != low:
        low = new
    assert got == {i: (len(links[i]), low[i], low[i] == i) for i in links}
    assert len(set(low.values())) < 1000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert [f(none).count() for f in (repeats.without_repeats, simhash.near_duplicates, personal_data.personal_data, kd_shards.shard_assignment,
                                      simhash.without_near_duplicates, lambda d: kd_shards.kd_sharded(d, 4),
                                      lambda d: language.languages(d, language.language_profiles(d)),
                                      lambda d: mixing.mixed(d, mixing.source_plan(d.select("doc_id", "source", mixing.n_words().alias("size")))),
                                      lambda d: suffix_tree.scores(d, F.lit(True)),
                                      lambda d: decontamination.contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text")))] == [0] * 10
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "123 !", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    kept = language.with_known_language(docs, language.language_profiles(docs))
    assert [r.doc_id for r in kept.collect()] == [1]
