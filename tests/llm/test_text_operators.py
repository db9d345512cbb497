"""The text operators on small rows made up here, against plain versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitline.llm import (byte_bpe, compression_quality, licenses, line_runs, mixing, near_duplicates, neighbours,
                          outliers, packing, personal_data)

DOC = "doc_id long, text string, lang string, source string, size long, shard int, node string"


def docs(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, 1, 2, "x") for i, t, lang, source in rows], DOC)


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in each column, an empty text, a repeated row and a long text."""
    rng = random.Random(1)
    return docs(spark, [(1, None, "en", "a"), (2, "", None, None), (3, "one", "en", "a"), (3, "one", "en", "a"),
                        (None, words(rng, 80), "en", "a"), (5, words(rng, 30_000), "de", "b"), (6, " \n\t\n", "en", "b")])


@pytest.fixture(scope="module")
def coder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return path, byte_bpe.coder(f.read())


def test_tree_gives_the_tokens_of_the_whole_text(coder):
    base = coder[1].encode_ordinary
    rng = random.Random(2)
    parts = ["don't", " we'll", "  ", "\n\n", "x" * 70, "12345", "…", "日本語、", "é", " ", "'", "re", "\t", " ", "!?"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(300))) for _ in range(150)] + ["a" * 5000, " " * 3000]
    for text in texts:
        ids = byte_bpe.encode(text, base, leaf=16)
        assert ids == base(text)
        assert byte_bpe.decode(ids, coder[1].decode_bytes, leaf=7) == text.encode()


def test_tokens_of_odd_rows(spark, odd, coder):
    bpe = byte_bpe.ByteBpe(spark, coder[0])
    rows = odd.select("text", bpe.encode(F.col("text")).alias("ids")).select("*", bpe.decode(F.col("ids")).alias("back"))
    for text, ids, back in rows.collect():
        assert ids == coder[1].encode_ordinary(text or "") and bytes(back) == (text or "").encode()


def test_nearest_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(300, 8)).round(2)
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    bad = [(1000, None), (1001, [0.0] * 8), (1002, [1.0, None] * 4), (1003, [float("nan")] * 8), (1004, [1.0, 2.0]), (1005, [])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    for q in range(0, 300, 50):
        score = (unit * unit[q]).sum(axis=1).round(12)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r["vec_id"] for r in got if r["query_id"] == q] == want
    assert {r["query_id"] for r in got} == set(range(0, 300, 50))
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_repeated_runs_lose_their_later_copies(spark, odd):
    rng = random.Random(4)
    run = "\n".join(words(rng, 20) for _ in range(4))
    short = words(rng, 10)
    own = [words(rng, 60) for _ in range(3)]
    df = docs(spark, [(1, f"{own[0]}\n{run}\n{short}", "en", "a"), (2, f"{own[1]}\n{run}\nend", "en", "a"),
                      (3, f"{short}\n{run}", "en", "a"), (4, own[2], "en", "a"), (5, own[2], "en", "a")])
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(df).collect()}
    assert got == {1: f"{own[0]}\n{run}\n{short}", 2: f"{own[1]}\nend", 3: short, 4: own[2], 5: ""}
    assert sorted(map(str, line_runs.without_repeated_runs(odd).collect())) == sorted(map(str, odd.collect()))
    assert line_runs.without_repeated_runs(odd.limit(0)).count() == 0


def test_runs_of_short_lines_match_brute_force(spark):
    rng = random.Random(10)
    texts = [[rng.choice(["a", "b", "a b", "c c c"]) for _ in range(rng.randrange(0, 30))] for _ in range(25)]
    texts += [texts[3] + ["z"] + texts[4], ["a"] * 40]
    seen, want = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(lines[first:last + 1])
                if len(" ".join(run).split()) >= 12:
                    gone |= set(range(first, last + 1)) if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    df = docs(spark, [(i, "\n".join(lines), "en", "a") for i, lines in enumerate(texts)])
    df = df.union(df.where("doc_id = 7"))
    assert {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(df, min_words=12).collect()} == want


def test_near_duplicates_match_brute_force(spark, odd):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randrange(40, 200)).split()
        for _ in range(rng.randrange(1, 25)):  # a family of copies with a few words changed
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    df = docs(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(df).collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in root[:]:
            for b in range(len(texts)):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
        break
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert got == dict(enumerate(root))
    alone = near_duplicates.near_duplicates(odd).collect()
    assert len(alone) == 7 and all(r["doc_id"] == r["component_id"] for r in alone)
    assert near_duplicates.without_near_duplicates(odd).columns == odd.columns


def test_outliers_are_rejected_and_the_rest_kept(spark, odd):
    rng = random.Random(6)
    rows = [(i, words(rng, 100), "en", "a" if i % 2 else None) for i in range(240)]
    rows += [(900, " ".join(f"{w}$$$" for w in words(rng, 100).split()), "en", "a"), (901, "too short", "en", "a"),
             (902, "one two three four " * 40, "en", "a")]
    df = docs(spark, rows)
    got = {r["doc_id"]: r for r in outliers.judged(df).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {900, 901, 902}
    assert got[902]["n_repeat_words"] == 160 and got[902]["base_failed"] and not got[900]["base_failed"]
    assert outliers.without_outliers(odd).count() <= 2
    assert outliers.without_outliers(odd.limit(0)).count() == 0


def test_personal_data_needs_checks_or_context(spark):
    # Made-up persons and numbers.
    text = ("é mail a.b@x.example.com or a@b, host 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, "
            "call +1 (743) 555-3824, bank GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32, "
            + "x " * 40 + "123-45-6789" + " y" * 40 + " ssn 123-45-6789")
    row = spark.createDataFrame([(text,), (None,), ("1" * 50_000,), ("a" * 50_000 + "@",)], "text string").select(
        personal_data.personal_data(F.col("text")).alias("s")).collect()
    assert [(x["kind"], text[x["start"]:x["end"]]) for x in row[0]["s"]] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert [r["s"] for r in row[1:]] == [[], [], []]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts.
    accounts = ["BE68 5390 0754 7034", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466",
                "PL61109010140000071219812874", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00", "MT84MALT011000012345MTLCAST001S"]
    texts = [" ".join(accounts), *(f"{a}{after}" for a in accounts for after in (" BIC", " EUR 50", " 1234 5678", ", x", ""))]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", F.filter(personal_data.personal_data(F.col("text")), lambda x: x["kind"] == "iban").alias("s")).collect()
    assert {r["text"]: [r["text"][x["start"]:x["end"]] for x in r["s"]] for r in found} == {
        t: [a for a in accounts if a in t] for t in texts}


def test_licences_by_sentences_and_rules(spark):
    texts = ["A tool.\nLicensed under the Apache License, Version 2.0.", "Permission is hereby granted, free of charge, to any person "
             "obtaining a copy\nof this software and associated documentation files. The above copyright notice and this permission "
             "notice shall be included in all copies or substantial portions of the Software.",
             "You may obtain a copy of the License at", "we licensed it", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        licenses.licences(licenses.sentences(F.col("text"))).alias("r")).collect()
    assert [(x["r"]["licences"], x["r"]["unexplained"]) if x["r"] else None for x in found] == [
        (["Apache-2.0"], []), (["MIT"], []), ([], ["Apache_copy"]), ([], []), ([], [])]


def test_standard_notice_of_each_licence(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License "
           "as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    notices = {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");',
        "MIT": "Released under the MIT License.",
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
                        "2. Redistributions in binary form must reproduce the above copyright notice. 3. Neither the name nor the names may "
                        "be used to endorse or promote products derived from this software without specific prior written permission.",
        "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "GPL-3.0-or-later": gnu.format("General", 3), "GPL-2.0-or-later": gnu.format("General", 2),
        "GPL-3.0-only": "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3.",
        "GPL-2.0-only": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "LGPL-3.0-or-later": gnu.format("Lesser General", 3), "LGPL-2.1-or-later": gnu.format("Lesser General", 2.1),
        "LGPL-2.0-or-later": gnu.format("Library General", 2),
        "LGPL-3.0-only": "under the terms of the GNU Lesser General Public License version 3, as published by the Free Software Foundation",
        "LGPL-2.1-only": "under the terms of version 2.1 of the GNU Lesser General Public License as published by the Free Software Foundation",
        "LGPL-2.0-only": "Licensed under the GNU Library General Public License, version 2",
        "AGPL-3.0-or-later": gnu.format("Affero General", 3),
        "AGPL-3.0-only": "under the terms of the GNU Affero General Public License, version 3, as published by the Free Software Foundation",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "CC-BY-NC-4.0": "licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-SA-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "licensed under Creative Commons Attribution 4.0 International",
        "BSD-4-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
                        "2. Redistributions in binary form must reproduce the above copyright notice. 3. All advertising materials "
                        "mentioning features or use of this software must display the following acknowledgement:",
        "Zlib": "This software is provided 'as-is', without any express or implied warranty. 1. The origin of this software must not be "
                "misrepresented;",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "CC0-1.0": "The person who associated a work with this deed has dedicated the work to the public domain",
        "CC-BY-ND-4.0": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "CC-BY-NC-ND-4.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "CC-BY-NC-SA-4.0": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "all rights reserved": "All rights reserved."}
    assert set(notices) == {name for _, name in licenses.RULES}
    found = spark.createDataFrame(list(notices.items()), "name string, text string").select(
        "name", licenses.licences(licenses.sentences(F.col("text"))).alias("r")).collect()
    assert {x["name"]: (x["r"]["licences"], x["r"]["unexplained"]) for x in found} == {name: ([name], []) for name in notices}


def test_tags_and_short_names(spark):
    tags = sorted({name for _, name in licenses.RULES} - {"all rights reserved"})
    rows = [(f"# SPDX-License-Identifier: {name}", name) for name in tags]
    rows += [("# SPDX-License-Identifier: GPL-2.0", "GPL-2.0-only"), ("Licensed under the GPLv3", "GPL-3.0-only"),
             ("licensed under the terms of the MIT license", "MIT")]
    found = spark.createDataFrame(rows, "text string, name string").select(
        "text", "name", licenses.licences(licenses.sentences(F.col("text"))).alias("r")).collect()
    assert {x["text"]: x["r"]["licences"] for x in found} == {text: [name] for text, name in rows}


def test_known_sentences_are_found_however_they_wrap(spark):
    rows = [(s.replace(" ", gap).upper(), name) for s, name in licenses.SENTENCES.items() for gap in ("\n * ", "  ", "\u00a0")]
    found = spark.createDataFrame(rows, "text string, name string").select(
        "text", "name", licenses.sentences(F.col("text")).alias("found")).collect()
    assert [r["text"] for r in found if r["found"] != [r["name"]]] == []


def test_mix_meets_its_targets(spark, odd):
    assert mixing.targets([10, 10, 100], [5, 2, 1], 180, 0, 2) == pytest.approx([20, 20, 140])
    assert mixing.targets([10, 10], [1, 9], 30, 1, 2) == pytest.approx([10, 20])
    rng = random.Random(7)
    df = docs(spark, [(i, words(rng, rng.randrange(1, 60)), "en", rng.choice("abc")) for i in range(600)])
    plan = mixing.mix_plan(df, shards=5)
    rows = mixing.with_copies(df, plan, "m").select("source", "m", F.size(F.split("text", " ")).alias("n")).collect()
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert sum(len(r["m"]["shards"]) * r["n"] for r in own) == pytest.approx(own[0]["m"]["target"], rel=0.01)
    assert {s for r in rows for s in r["m"]["shards"]} == set(range(5))
    assert mixing.mix(odd, least=1.0).select("text").distinct().count() == odd.select("text").distinct().count()
    assert mixing.mix(odd.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1.5, 1.97])
def test_mix_meets_its_targets_around_very_long_documents(spark, total):
    rng = random.Random(5)
    sizes = [(f"s{s:02}", n) for s in range(40) for n in [4_000, *(rng.randint(20, 40) for _ in range(400))]]
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, n int").select(
        "doc_id", "source", F.repeat(F.lit("w "), F.col("n")).alias("text"), "n")
    plan = mixing.mix_plan(df, weights=(1,), total=total, shards=3)
    shards = F.col("m.shards")
    sums = mixing.with_copies(df, plan, "m").groupBy("source").agg(
        F.sum(F.size(shards) * F.col("n")).alias("taken"), F.first("m.target").alias("target"),
        F.max(F.size(shards)).alias("most"), F.sum(F.size(F.filter(shards, lambda x: x.isNull()))).alias("lost")).collect()
    assert len(sums) == 40 and all(abs(r["taken"] - r["target"]) <= 40 for r in sums)
    assert all(r["most"] <= 2 and r["lost"] == 0 for r in sums)


def test_split_uses_each_block_once():
    quotas = np.array([7, 0, 31, 12])
    parts = mixing.split(quotas, 6, np.random.default_rng(1))
    assert (parts.sum(axis=1) == quotas).all() and (parts >= 0).all() and np.ptp(parts.sum(axis=0)) <= 1


def test_shards_hold_groups_whole_and_are_even(spark, odd):
    assert packing.best_fit([(7, 1), (6, 1), (4, 1), (3, 1)], 10) == [(7, 1, 0), (6, 1, 1), (4, 1, 1), (3, 1, 0)]
    rng = random.Random(8)
    df = docs(spark, [(i, words(rng, rng.randrange(1, 60), 40 if i % 9 else 1), "en", "a") for i in range(800)])
    rows = packing.pack(df, shards=6).join(df.select("doc_id", "text"), "doc_id").collect()
    size, where = [0] * 6, {}
    for r in rows:
        size[r["shard"]] += r["size"]
        assert where.setdefault(r["text"], r["shard"]) == r["shard"] and r["size"] == len(r["text"]) + 16
    assert max(size) < 1.02 * min(size)
    for s in range(6):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert packing.pack(odd, capacity=1000).count() == 7 and packing.pack(odd.limit(0), shards=3).count() == 0


def test_best_fit_by_size_equals_packing_one_by_one():
    rng = random.Random(12)
    for capacity in (50, 97, 400):
        sizes = sorted((rng.randrange(1, 60) for _ in range(500)), reverse=True)
        room, one_by_one = [], []
        for size in sizes:
            fits = [(left, at) for at, left in enumerate(room) if left >= size]
            at = min(fits)[1] if fits else len(room)
            if not fits:
                room.append(max(capacity, size))
            room[at] -= size
            one_by_one.append((size, at))
        runs = packing.best_fit(sorted(Counter(sizes).items(), reverse=True), capacity)
        assert [(size, where) for size, n, where in runs for _ in range(n)] == one_by_one
        shards = packing.into_shards(sorted(Counter(sizes).items(), reverse=True), 7)
        assert {where for _, _, where in shards} == set(range(7)) and sum(n for _, n, _ in shards) == 500


def test_quality_is_learnt_from_the_labels(spark):
    rng = random.Random(9)
    text = lambda good: " ".join(w + ("" if good else "###") for w in words(rng, 80).split())
    df = docs(spark, [(i, text(i % 3 > 0), "en", "a") for i in range(300)] + [(900, None, "en", "a"), (901, "", "en", "a")])
    labels = df.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = compression_quality.fit(df, labels, F.lit(True))
    got = dict(df.select("doc_id", model.score(F.col("text"))).collect())
    assert all((got[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= got[900] == got[901] <= 1
    none = compression_quality.fit(df, labels.limit(0), F.lit(True))
    assert {s for s, in df.select(none.score(F.col("text"))).collect()} == {0.5}
