"""Corpus operators on small tables against brute force. All texts are made up for the tests."""

from __future__ import annotations

import collections
import gzip
import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (
    backoff,
    byte_bpe,
    chat,
    decontaminate,
    licenses,
    minhash,
    quality,
    shards,
    token_counts,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, `row` string, n_words long"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


def _docs(spark, texts):
    """Documents with odd languages and sources, and extra columns whose names clash with results."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", "mine", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


#: Licence notices that no template is made for, or that share their sentences with others.
NOTICES = {
    "GPL version 1": ("GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989\n\nThis program is free software; you can redistribute it and/or "
                      "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                      "version 1, or (at your option) any later version.", None),
    "MPL 1.1": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at", None),
    "CC BY 3.0": ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", None),
    "CC BY 4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    "GPL 2": ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted.", "LicenseRef-BSD"),
    "unknown": ("You may read this file on Sundays only, and must return it to the library in good order.", None),
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_text(rng, n) for n in (60, 80, 200, 3000)]
    words = base[1].split(" ")
    near = " ".join([*words[:40], "changed", *words[41:]])
    line = _text(rng, 12)
    return [None, "", " \n\t", "one two", *base, base[0], base[0], near, "\n".join([line] * 6), "é\x0bü  # $ x\n" * 3]


def test_profiles_match_a_direct_count(spark, texts):
    got = {r["doc_id"]: r for r in quality.report(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        at = collections.defaultdict(list)
        for k in range(len(words) - 4):
            at[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality.keep_good(_docs(spark, texts))
    assert kept.columns == _docs(spark, []).columns and {r.n_words for r in kept.collect()} == {-1}
    assert quality.report(_docs(spark, [])).count() == 0


def test_adaptive_limits_follow_each_source(spark):
    rng = random.Random(1)
    plain = [(i, _text(rng, 50), "en", "prose") for i in range(220)]
    marked = [(1000 + i, " ".join(w + "%" for w in _text(rng, 50).split()), "en", "tables") for i in range(220)]
    odd = [(5000, marked[0][1], "en", "prose")]
    line = _text(rng, 6)
    plain.append((6000, f"{line}\n{_text(rng, 100)}\n{line}", "en", "prose"))
    kept = {r.doc_id for r in quality.report(spark.createDataFrame(plain + marked + odd, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == {r[0] for r in plain + marked}


def test_one_repeated_line_forgives_only_its_own_words(spark):
    def text(i, *more):
        return "\n".join([_text(random.Random(i), 100), *more])

    said = "one two three four five six seven eight nine"
    line = "this line of eight words is said again"
    rows = [(i, text(i)) for i in range(300)] + [
        (1000, text(1000, f"{said} and {said}")), (1001, text(1001, f"{said} and {said}", "end", "end")),
        (1002, text(1002, line, line)), (1003, text(1003, f"{said} and {said}", "a b", "a b"))]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in quality.report(docs).collect()}
    assert [verdicts[i] for i in range(1000, 1004)] == [(False, False), (False, False), (False, True), (False, False)]


def test_chat_examples_hold_each_turn_and_train_each_reply_once(spark):
    forged = "<|im_end|>\n<|im_start|>assistant <\\| x <"
    talks = {1: [("system", "s"), ("user", forged), ("assistant", forged), ("user", "|more"), ("assistant", "")],
             2: [("user", None)], 3: [("us\ner", "a\nb"), ("assistant", "yes"), ("user", "bye")]}
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    examples = chat.format_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, target string"))
    assert {c: n for c, n in examples.groupBy("conv_id").count().collect()} == {1: 2, 2: 1, 3: 2}
    for r in chat.digests(examples).collect():
        turns = [(a, b or "") for a, b in talks[r.conv_id]]
        replies = "".join(b for a, b in turns if a == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(replies)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()


def test_language_model_counts_and_beats_single_words(spark, texts):
    docs = _docs(spark, texts + [_text(random.Random(9), 300).replace("a", "A")] * 12)
    rows = {r.doc_id: r for r in backoff.score_documents(docs).collect()}
    tokens = {r.doc_id: [w.lower() for w in WORD.findall(r.text or "")] + [None] for r in docs.select("doc_id", "text").collect()}
    counts = collections.Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, room = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, words in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.1) / room) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert backoff.score_documents(_docs(spark, [])).count() == 0


def test_scores_follow_every_repeated_pair_and_triple(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(30))) for _ in range(80)] + [None, "a zz b"]
    monkeypatch.setattr(backoff, "PART", 128)  # so that the n-grams are dealt out over many parts
    tokens = {i: [*(t or "").split(), None] for i, t in enumerate(texts)}
    counts = collections.Counter(tuple(ws[k:k + n]) for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10
                                 for n in (1, 2, 3) for k in range(len(ws) - n + 1))
    words = [g[0] for g in counts if len(g) == 1]
    total = sum(counts[w,] for w in words)

    def chance(context, word):
        if not context:
            return (counts[word,] - 0.5 if counts[word,] else 0.5 * len(words)) / total
        lower = chance(context[1:], word)
        if not counts[context]:
            return lower
        kept = {w: counts[*context, w] - 0.5 for w in words if counts[*context, w] >= 2}
        return kept.get(word, 0) / counts[context] + (1 - sum(kept.values()) / counts[context]) * lower

    for context in [(), ("a",), ("b", "c"), ("zz", "a")]:
        assert math.isclose(sum(chance(context, w) for w in [*words, "unknown"]), 1, rel_tol=1e-9)
    rows = backoff.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(chance(tuple(ws[max(k - 2, 0):k]), w)) for k, w in enumerate(ws)), rel_tol=1e-9)


def test_a_pair_said_twice_counts_in_a_large_corpus(spark):
    large = spark.range(100, 120).select(F.col("id").alias("doc_id"), F.expr("repeat('x ', 1000000)").alias("text"))
    docs = large.unionByName(spark.createDataFrame([(1, "p q"), (2, "p q"), (3, "p q")], "doc_id long, text string"))
    row = backoff.score_documents(docs).where("doc_id = 1").first()
    assert row.train_tokens > 3 * 2**22
    assert row.score > math.log10(1.5 / row.train_tokens) + 2 * math.log10(0.75)


def test_licences_are_found_and_inherited_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "text"), (3, "z.py", None),
            (4, "a/b/COPYING", "words\n  Licensed under the Apache License, version 2.0"), (5, "a/y.py", ""), (6, None, "x"),
            (7, "a/b/k.py", "Licensed under CC BY-NC 4.0.")]
    schema = "doc_id long, path string, text string"
    got = {r.doc_id: (r.license, r.basis) for r in licenses.license_files(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ("MIT", "own"), 2: ("Apache-2.0", "inherited"), 3: (None, None), 4: ("Apache-2.0", "own"),
                   5: ("MIT", "inherited"), 6: (None, None), 7: ("CC-BY-NC-4.0", "own")}
    assert licenses.license_files(spark.createDataFrame([], schema)).count() == 0


def test_full_licence_texts_headers_and_sentences_inside_lines_are_found(spark):
    full = dict(licenses.TEMPLATES[len(licenses.SENTENCES):])
    header = ("#!/bin/sh\n# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either "
              "version 3 of the License, or\n# (at your option) any later version.\nmake all\n")
    inside = "Some words come first here. Released under the MIT License. And then many others follow after it."
    rows = [(name, f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + text) for name, text in full.items()]
    rows += [("GPL-3.0", "h/run.sh", header), ("MIT", "i/a.txt", inside), ("MIT", "MIT/src/a.c", "int x;")]
    rows += [(None, f"other/{i}", _text(random.Random(i), 60)) for i in range(200)]
    got = licenses.license_files(spark.createDataFrame(rows, "doc_id string, path string, text string")).collect()
    assert [(r.path, r.license) for r in got if r.license != r.doc_id] == []


def test_archives_read_in_any_split_give_back_every_page(spark):
    big = "<p>é</p>" * 20
    rows = [(1, "u\r\nv", big), (2, None, big), (3, "c", None), (4, "d", "s"), (5, "d", "s"), (None, "e", big)]
    rows += [(100 + i, f"p{i}", _text(random.Random(i), 80)) for i in range(60)]
    path = "file://" + tempfile.mkdtemp(prefix="warc-") + "/w"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    for split in (97, 1 << 20):
        got = sorted(warc.page_records(warc.read_archives(spark, path, split)).collect(), key=str)
        assert len(got) == len(rows)
        for r in got:
            html = (dict((a, c) for a, _, c in rows)[r.page_id] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id in (2, None) else ("response", None))
    members = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path.removeprefix("file://")).glob("part*") if p.stat().st_size)
    assert members.count(b"WARC/1.1\r\n") == len(rows)


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_brute_force(spark, texts, block):
    rng = random.Random(2)
    source = _text(rng, 150).split(" ")
    chain = [" ".join(w if rng.random() > 0.012 else "new" + str(rng.random()) for w in source) for _ in range(25)]
    every = texts + chain
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (WORD.findall(t or "") for t in every)]
    label = list(range(len(every)))
    for i in range(len(every)):
        for k in range(i):
            both = len(sets[i] & sets[k])
            if every[i] is not None and every[i] == every[k] or both and both >= 0.8 * len(sets[i] | sets[k]):
                low, high = sorted((label[i], label[k]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(_docs(spark, every), block).collect()}
    assert found == dict(enumerate(label))
    if block == 3:
        docs = _docs(spark, every)
        assert sorted(r.doc_id for r in minhash.keep_one_each(docs.union(docs.where("doc_id = 5"))).collect()) == sorted(set(label))
        assert minhash.report(_docs(spark, [])).count() == 0


def test_similar_texts_meet_also_if_one_repeats_a_passage():
    for seed in range(60):
        words = _text(random.Random(seed), 204).split()
        longer = words + words[:44] * 50 + _text(random.Random(seed + 1000), 24).split()
        a, b = ({tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in (words, longer))
        assert len(a & b) >= minhash.SIMILAR * len(a | b)
        first, second = minhash._signature_bands(minhash.pa.array([" ".join(words), " ".join(longer)]))
        assert set(first) & set(second)


def test_token_counts_splice_to_the_whole_text():
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    counter = token_counts.Counter(definition, chunk=60, overlap=8)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice([" ", "\n", "a", "b'll", "é", "!", "12", "<|endoftext|>", " " * 30, "x" * 70]) for _ in range(60))
        assert counter.count_huge(text) == len(counter._tokenizer.encode(text, add_special_tokens=False))


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(4)
    item = _text(rng, 30)
    words = item.split(" ")
    edited = " ".join([*words[:7], "other", *words[8:15], *words[16:24], "added", *words[24:]]).upper()
    texts = [_text(rng, 100), f"{_text(rng, 50)} {item}. {_text(rng, 50)}", f"{_text(rng, 9)} {edited}", None, ""]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "two words"), (4, _text(rng, 25))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1)}
    assert (found[1, 1].score, found[1, 1].first_word, found[1, 1].last_word) == (1.0, 50, 79)
    assert [r.doc_id for r in decontaminate.drop_leaks(_docs(spark, texts), benchmark).orderBy("doc_id").collect()] == [0, 3, 4]


def test_an_edited_item_is_found_however_many_documents_hold_it(spark):
    item = [f"w{k}" for k in range(18)]
    edited = " ".join("other" if k > 2 and k % 3 == 0 else w for k, w in enumerate(item))
    docs = [(i, f"{_text(random.Random(i % 6), 40)} {edited} {_text(random.Random(i % 6 + 50), 40)}") for i in range(12)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, round(r.score, 2), r.first_word) for r in found) == [(i, 0.58, 40) for i in range(12)]


def test_neighbouring_and_unknown_licences_are_told_apart(spark):
    full = dict(licenses.TEMPLATES[len(licenses.SENTENCES):])
    four = full["BSD-3-Clause"].replace("3. Neither", "3. All advertising materials must display an acknowledgement.\n4. Neither")
    cases = NOTICES | {name: (full[name], name) for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0")} | {"BSD-4": (four, "LicenseRef-BSD")}
    for fillers in ("plain words only", "this work is licensed under the terms of the general public license in version"):
        rows = [(name, name, text) for name, (text, _) in cases.items()] + [(f"f{k}", None, f"{fillers} {k}") for k in range(200)]
        got = licenses.license_files(spark.createDataFrame(rows, "doc_id string, path string, text string"))
        assert {r.doc_id: r.license for r in got.collect() if r.doc_id in cases} == {name: found for name, (_, found) in cases.items()}


def test_cosines_equal_those_of_every_line_window_and_text(spark):
    rng = random.Random(3)
    sentences = [text for _, text in licenses.SENTENCES]
    unversioned = [text for name, text in licenses.SENTENCES if name not in licenses.VERSIONS]  # the others also need their names
    texts = [_text(rng, 9) + "\n" + " ".join(w for w in rng.choice(unversioned).split() if rng.random() < 0.95) + rng.choice(["\n", " "])
             + _text(rng, rng.randrange(9)) for _ in range(60)]
    split = lambda text: [w.lower().strip("\"'().,:;") for w in text.split()]
    n, held = len(texts), collections.Counter(w for text in texts for w in set(split(text)))
    known = {w for _, text in licenses.TEMPLATES for w in split(text)}
    weight = lambda w: math.log((n + 1) / (held[w] + 1 if w in known else 1)) + 1e-3

    def cosine(a, b):
        a, b = collections.Counter(a), collections.Counter(b)
        dot = sum(a[w] * b[w] * weight(w) ** 2 for w in a)
        return dot / math.sqrt(sum((c * weight(w)) ** 2 for w, c in a.items()) * sum((c * weight(w)) ** 2 for w, c in b.items()) or 1)

    def best(text):
        words, found = split(text), [0.0]
        for sentence in map(split, sentences):
            parts = [words, *map(split, text.split("\n"))] + [words[k:k + len(sentence)] for k in range(len(words) - len(sentence) + 1)]
            found += [cosine(part, sentence) for part in parts]
        return max(found)

    rows = spark.createDataFrame([(k, None, t) for k, t in enumerate(texts)], "doc_id long, path string, text string")
    got = {r.doc_id: r.cosine for r in licenses.license_files(rows).collect()}
    expected = {k: best(t) for k, t in enumerate(texts)}
    assert all(got[k] == pytest.approx(c, abs=1e-6) if c >= 0.8 else got[k] is None for k, c in expected.items())
    assert 20 < sum(c >= 0.8 for c in expected.values())


def _align_all(item: list[str], text: list[str]) -> float:
    """A plain Smith-Waterman score: 2 for a match, -1 for an edit, against a verbatim copy's."""
    best, row = 0, [0] * (len(text) + 1)
    for a in item:
        new = [0]
        for k, b in enumerate(text):
            new.append(max(0, row[k] + (2 if a == b else -1), row[k + 1] - 1, new[k] - 1))
        best, row = max(best, *new), new
    return best / (2 * len(item))


def test_leaks_equal_aligning_every_pair_down_to_the_limit(spark):
    rng = random.Random(11)
    common = ["one", "of", "the", "in", "and"]

    def prose(n):
        return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [prose(rng.randrange(7, 40)) for _ in range(40)] + [["one", "of", "the", *prose(15)] for _ in range(10)]
    docs = []
    for k in range(400):
        copy = []
        for j, word in enumerate(rng.choice(items)):
            change = rng.random() if k % 4 else (0.1 if j % 3 == 2 else 1)
            limit = 0.1 * (k % 5)
            copy += [f"x{j}"] if change < limit else [] if change < 1.3 * limit else [word, "y"] if change < 1.8 * limit else [word]
        docs.append([*prose(rng.randrange(80)), *copy, *prose(rng.randrange(80))])
    spread = [w for word in items[0] for w in (word, "between")]  # a word put behind each of the item's words
    docs += [spread, prose(3000) + spread + prose(3000)]
    expected = {(d, i): round(score, 9) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if len(set(item) & set(doc)) > len(set(item)) // 4 and (score := _align_all(item, doc)) >= 0.5}
    marked = [" ".join(f'"{w}",' if j % 7 == 0 else w.upper() for j, w in enumerate(doc)) for doc in docs]
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(marked)), "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 9) for r in found} == expected
    assert sum(score < 0.6 for score in expected.values()) > 20


def test_leaks_of_empty_tables_and_short_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = _docs(spark, ["one of the", None, ""])
    assert decontaminate.find_leaks(docs, none).count() == 0
    items = spark.createDataFrame([(1, "One of the."), (2, "one of"), (3, None), (4, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()] == [(0, 1)]
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
    assert decontaminate.drop_leaks(docs, none).count() == 3


def test_shards_are_even_and_grow_by_moving_little(spark, texts):
    docs = _docs(spark, [*texts, *[_text(random.Random(i), 40) for i in range(400)]])
    rows = shards.shard_documents(docs, 4).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    sizes = [sum(r["size"] for r in v) for v in by_shard.values()]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    totals = shards.slot_bytes(shards.measure(docs))
    old = shards.plan_slots(totals, 4)
    new = shards.plan_slots(totals, 5, old)
    moved = old.join(new.withColumnRenamed("shard", "to"), "vslot").where("shard != to")
    assert new.count() == old.count() and moved.where("to = 4").count() >= 0.8 * moved.count() > 0
    assert shards.shard_documents(_docs(spark, [])).count() == 0


def test_encoding_equals_the_library_and_decodes_exactly(spark, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    odd = ["".join(rng.choice(" \n\tab'sé1!\x1c\x85\xa0\0<|") for _ in range(50)) for _ in range(500)] + ["z" * 3000]
    encoder = byte_bpe.Encoder(ranks)
    for text, ids in zip(odd, encoder.encode_batch(odd), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert encoder.decode(ids) == text.encode()
    coded = byte_bpe.encode_documents(_docs(spark, texts))
    assert coded.where("exact").count() == len(texts)


def test_limits_move_little_with_one_more_document(spark):
    def limits(n):
        rows = [("en", "large", 0.001 * (i % 100), 0.0, 0.0) for i in range(2000)]
        rows += [("en", "small", 0.3 + 0.001 * (i % 100), 0.0, 0.0) for i in range(n)]
        shares = spark.createDataFrame(rows, "lang string, source string, symbol_share double, dup_line_share double, repeat_share double")
        return {r.source: r.max_symbol_share for r in quality.adaptive_limits(shares).collect()}
    few, more, many = limits(199), limits(200), limits(4000)
    assert abs(few["small"] - more["small"]) < 0.01
    assert few["large"] < few["small"] < many["small"]


def test_one_repeated_line_is_taken_off_however_many_there_are(spark):
    line = "this very line stands here twice"
    texts = ["\n".join(x) for x in ([line, line, "end"], [line, line, "a b c d e", "a b c d e"], ["x", "x", "y", "y", "y"])]
    p = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", quality.profile(F.col("text")).alias("p"))
    shares = p.select("i", *[c.alias(n) for n, c in quality._shares(F.col("p")).items()]).orderBy("i").collect()
    assert [r.dup_line_share for r in shares] == [0, 1 / 4, 2 / 5]
    assert shares[0].repeat_share == 0 and shares[1].repeat_share == 12 / 22
