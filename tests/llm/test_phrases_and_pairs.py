"""Shared passages, firm phrases and hard negatives on small rows made up here, against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitline.llm import collocations, decontamination, hard_negatives, hashing


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def covered(texts, items):
    """Each text's words inside windows of items, and those items."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        own = word.findall(lower(text))
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at:at + size])].add(i)
    out = {}
    for i, text in texts:
        own, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= items_here
        out[i] = (len(own), sorted(hit), sorted(x for x in found if x is not None))
    return out


def test_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    words = lambda n: [rng.choice("ab cd EF Gh é 12 x-y k".split()) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([1, 2, 4, 5, 7, 9, 10, 11, 25, 40])]
    items += [(70, None), (71, "-- !"), (72, items[8][1]), (72, items[8][1]), (None, items[9][1])]
    texts = []
    for i in range(60):
        parts = words(rng.randrange(0, 40))
        for _, text in rng.sample(items, 2):
            own = (text or "").split()
            parts += own[rng.randrange(0, 3):] + words(3)
        texts.append((i, "\n".join(parts)))
    texts += [(100, None), (101, ""), (None, items[8][1]), (102, "q " * 5000 + items[9][1])]
    docs = spark.createDataFrame([(*t, 1) for t in [*texts, texts[3]]], "doc_id long, text string, items int")
    bench = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, size int")
    want = covered(texts, items)
    got = decontamination.contamination(docs, bench).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words_hit = [w for s in r["spans"] for w in range(s["first"], s["end"])]
        assert (r["n_words"], words_hit, r["items"]) == want[r["doc_id"]]
    clean = decontamination.contamination(docs, bench.limit(0)).collect()
    assert len(clean) == len(got) and all(r["spans"] == [] and r["items"] == [] for r in clean)
    assert decontamination.contamination(docs.limit(0), bench).count() == 0


def test_a_phrase_is_named_in_one_part_of_the_corpus(spark):
    texts = spark.range(0, 64, 1, 8).selectExpr("'en' as lang", "'one two three, four five six' as text")
    words = collocations.frequent_words(texts, 30)
    relation = collocations.occurrences(texts, hashing.bit_table(words.select("key")))
    often = collocations.counted(relation, 2, 30, slots=3)
    pairs = collocations.thinned(relation, 2, hashing.bit_table(often.select("key")))
    names = collocations.named(pairs, 2, hashing.bit_table(often.select("place")))
    assert pairs.select("part").distinct().count() == 8
    assert sorted(r["key"] for r in names.collect()) == sorted(r["key"] for r in often.collect())
    assert often.count() == 4


def phrases(rows, least, top):
    """Firm phrases by counting every run of up to four words."""
    often, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0B\f\r]", lower(text)):
            own = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(own)
            for size in range(1, 5):
                often[lang or "und"].update(tuple(own[at:at + size]) for at in range(len(own) - size + 1))
    for lang, f in often.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = lambda p, q: len(p) < len(q) and any(q[at:at + len(p)] == p for at in range(len(q)))
        out = []
        for p, a in found.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in found.items()):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                out.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(out)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


def test_firm_phrases_match_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["Ab", "ab", "cd", "é", "x-y", "cd ef", "ef "]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"])
                             for _ in range(n))
    rows = [(text(rng.randrange(0, 60)), rng.choice(["en", "ab", None, "und"])) for _ in range(200)]
    rows += [(None, "en"), ("", "en"), (text(5000), "ab"), rows[0], rows[0]]
    df = spark.createDataFrame([(i, *r, 7) for i, r in enumerate(rows)], "doc_id long, text string, lang string, words int")
    got = [tuple(r) for r in collocations.collocations(df, least=12, top=15).collect()]
    assert sorted(got) == sorted(phrases(rows, 12, 15)) and len(got) > 30
    assert collocations.collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["spread", "tied"])
def test_hard_negatives_match_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(700, 6)).round(2 if kind == "spread" else 0)
    v[40:90] = v[40]
    labels = rng.integers(0, 3, 700)
    rows = [(i, x.tolist(), int(y)) for i, (x, y) in enumerate(zip(v, labels))]
    odd = [(900, None, 1), (901, [1.0] * 6, None), (902, [1.0, None] * 3, 1), (903, [math.inf] * 6, 1), (904, [1.0], 1), (905, [], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:1]], "vec_id long, embedding array<double>, label int, rank int")
    whole = np.floor(256 * v).astype(int)
    want = []
    for a in range(0, 700, 50):
        score = whole @ whole[a]
        order = [int(b) for b in np.lexsort((np.arange(700), -score)) if b != a]
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            near = [b for b in order if labels[b] != labels[a] and 80 * score[p] <= 100 * score[b] <= 100 * score[p]]
            want += [(a, p, rank, b, score[p], score[b]) for rank, b in enumerate(near[:5], 1)]
    got = hard_negatives.hard_negatives(df, (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < 900))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_trees_search_large_numbers_exactly():
    import pandas as pd

    big = 2**40
    rows = pd.DataFrame({"id": range(300), "label": [i % 2 for i in range(300)], "v": [np.array([big, i]) for i in range(300)]})
    found = hard_negatives.Tree(rows).search(0, 0, np.array([big, 1]), True, [(-math.inf, math.inf), (0, big * big + 9)], 2)
    assert found == [[(big * big + 298, 298), (big * big + 296, 296)], [(big * big + 8, 8), (big * big + 6, 6)]]


def test_bit_tables_hold_all_their_hashes(spark):
    hashes = np.random.default_rng(4).integers(-2**63, 2**63 - 1, 3000)
    table = hashing.bit_table(spark.createDataFrame([(int(h),) for h in hashes[:1500]], "h long"), power=16)
    held = hashing.may_hold(table, hashes.view(np.uint64))
    assert held[:1500].all() and held[1500:].mean() < 0.1
