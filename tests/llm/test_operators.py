"""Text operators against plain-Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse.llm import jaccard_join, language, licenses, mixing, neighbours, packing, pii, quality, suffix_tree, warc
from jobpulse.llm.words import shingles, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, extra int"
WORDS = "river stone light over under green field small house every winter garden quiet morning train paper".split()


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words)) + f" n{seed}"


# Made-up texts: copies, near copies, blank, NULL, one long and one repetitive text.
ROWS = [(i, sentence(i, 60), "en", "a" if i % 3 else "b", 1) for i in range(40)]
ROWS += [(100 + i, sentence(7, 60).replace("n7", f"n7 copy{i}"), "en", None, None) for i in range(5)]
ROWS += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, " \n\t ", None, "a", 0), (203, "one", "en", "b", 0)]
ROWS += [(204, sentence(3, 60), "en", "b", 2), (204, sentence(3, 60), "en", "b", 2), (None, sentence(5, 60), "en", "b", 2)]
ROWS += [(205, sentence(9, 20_000), "en", "a", 1), (206, "same line here now ok\n" * 30, "en", "a", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_follow_words():
    text = "The the cat  THE\ncat É é"
    hashes = word_hashes(text.encode())
    assert len(hashes) == len(split(text))
    assert hashes[0] == hashes[2] and hashes[4] != hashes[5]
    assert len(shingles(hashes[:2], 3)) == 1 and len(shingles(hashes[:0], 3)) == 0


def test_measures_match_plain_counts(docs):
    def counts(text):
        words, text = split(text), text or ""
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in text.split("\n") if split(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    got = quality.text_measures(docs.select("extra", "text", F.col("text").alias("kept")))
    for row in got.collect():
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == counts(row.kept)


def test_unusual_documents_are_turned_away(spark, none):
    rows = [(i, sentence(i, 80), "en", "a", 0) for i in range(300)]
    rows += [(900, re.sub(" ", " ### ", sentence(1, 80)), "en", "a", 0), (901, None, None, None, None)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {r.doc_id: r.kept for r in verdicts}
    plain = [r for r in verdicts if r.doc_id < 300 and r.n_repeat_words == 0]
    assert len(plain) > 280 and all(r.kept for r in plain)
    assert not kept[900] and not kept[901]
    assert quality.quality_verdicts(none).count() == 0


def test_sources_near_their_targets(docs, none):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS)
    assert all(r.taken <= 3 * r.size and r.taken % max(1, r.size) == 0 for r in rows)
    assert {(r.source, r.target) for r in rows} == {(r.source, r.target) for r in mixing.mix_sources(docs).collect()}
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(none).count() == 0


@pytest.mark.parametrize(("width", "num", "den"), [(3, 9, 10), (5, 4, 5), (1, 1, 2)])
def test_groups_match_all_pairs(docs, width, num, den):
    sets = {}
    for place, (key, text, *_) in enumerate(ROWS):
        words = split(text.lower() if text else text)
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets[place] = (key, grams)
    group = {p: p for p in sets}
    for a, (_, x) in sets.items():
        for b in range(a):
            y = sets[b][1]
            if x and y and den * len(x & y) >= num * len(x | y):
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    least = {}
    for p, g in group.items():
        if sets[p][0] is not None:
            least[g] = min(least.get(g, 10**9), sets[p][0])
    want = Counter((sets[p][0], len(sets[p][1]), least.get(g)) for p, g in group.items())
    got = jaccard_join.similar_groups(docs, width=width, similarity=(num, den))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want


def test_languages_by_their_letters(spark, none):
    english, german = "the house and the garden with that other thing", "der garten und das haus mit den anderen dingen"
    rows = [(i, (english, german)[i % 2] + f" {i}", ("en", "de")[i % 2], "a", 0) for i in range(40)] + [(50, None, None, None, 0), (51, "12 34", "en", "a", 0)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 4 < 2).collect()}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] and 0 <= got[i].score <= 1 for i in range(40))
    assert got[50].lang_pred == got[51].lang_pred == "und"
    assert language.identify_languages(none, F.lit(True)).count() == 0


def test_archives_round_trip_in_small_splits(spark, workdir):
    rows = [(i, "http://x/ y", None if i % 9 == 0 else f"<p>{i % 20}</p>" * (i % 20) * 40) for i in range(120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    # Stored without compression, so that the magic inside payloads stands in the file.
    records = warc.page_records(pages).withColumn("payload", F.concat("payload", F.lit(bytearray(warc.MAGIC + b"x" + warc.MAGIC))))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        warc.write_archives(records, f"{workdir}/warc", level=0)
        got = warc.read_archives(spark, f"{workdir}/warc", f"{workdir}/read").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {r.record_id: r for r in records.collect()}
    assert len(got) == len(rows) == len({r.record_id for r in got})
    for r in got:
        source = want[r.record_id]
        assert (r.refers_to, r.payload_bytes) == (source.refers_to, len(source.payload))
        assert r.payload_digest == warc.payload_digest(bytes(source.payload))
        assert r.payload is None if r.refers_to else bytes(r.payload) == bytes(source.payload)
    names = [x for x in os.listdir(f"{workdir}/warc") if x.startswith("part-")]
    assert gzip.open(f"{workdir}/warc/{names[0]}").read(5) == b"WARC/"


# A made-up record, compressed at level 6, with the gzip magic in its Huffman table.
MAGIC_IN_TABLE = (
    "H4sIAAAAAAAA/y3OXU+CUACA4Xs2/gMzcZIggUl1NIvEhkkoH4sIslyeACcHOkADIn97tXX37rl6Hdmc8kJfIAnntzi7SiGgMMzSBGXwH034luAtN1cANS4w"
    "AukmgOBsQhLTBOUQ5ZwGUZCHgBKGJyRBEoaqT9qHm9SXr8sgsqXLdlWuyxb9xPDLrF7AgfUF3Atx4bDy6/eD3q97eWMwRxE9dtaV8jncWzZ7t2uFxw29FEHX"
    "i4vE1Cz8eOj4550Y7ICIw6vso46g91wAqWd0PZbR8ftc2Jyq93GwCtWZ4q5epNtmNNBc3jeE0bb5O/sBPwGVRe4AAAA="
)


@pytest.mark.parametrize("split", ["100", "1000000"])
def test_records_with_the_magic_before_their_text(spark, workdir, split):
    member, empty = base64.b64decode(MAGIC_IN_TABLE), gzip.compress(b"", mtime=0)
    assert member.count(warc.MAGIC) == 2
    os.mkdir(f"{workdir}/warc")
    with open(f"{workdir}/warc/part-0.txt", "wb") as file:
        file.write((member + empty) * 20)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = warc.read_archives(spark, f"{workdir}/warc", f"{workdir}/read").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.record_id, r.payload_bytes) for r in got] == [("urn:page:7", 150)] * 20


def test_word_model_is_exact_and_tree_is_a_distribution(docs, none):
    got = suffix_tree.score_texts(docs, F.col("doc_id") < 30)
    counts = Counter(w for k, t, *_ in ROWS if k is not None and k < 30 for w in [*split(t.lower()), None])
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for key, text, *_ in ROWS:
        tokens = [*split((text or "").lower()), None]
        score = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        want[(key, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(score, 3))] += 1
    rows = got.collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    tree = suffix_tree.grow_tree({0: {0: (np.array([97, 98]), np.array([90, 10]))}, 1: {97: (np.array([98]), np.array([80]))}}, gain=1)
    seen = 10.0 ** tree.log10.astype(float)
    unseen = 256 - (seen.shape[1] - 1)
    assert seen[:, :-1].sum(axis=1) + unseen * seen[:, -1] == pytest.approx(np.ones(len(seen)), abs=1e-4)
    assert suffix_tree.score_texts(none, F.lit(True)).count() == 0


def test_every_id_is_packed_once(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(docs, path).collect()
    want = Counter((k, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for k, t, *_ in ROWS if k not in (None, 204))
    own, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.start, p.sequence_id)):
        if p.doc_id not in (None, 204):
            own.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert Counter((k, tuple(v)) for k, v in own.items()) == want
    for parts in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack_documents(none, path).count() == 0


def test_added_tokens_and_long_blanks_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    # Made-up texts.
    texts = ["end <|endoftext|> start", "<|endoftext|>", "a" + " " * 1_200_000 + "b", "a" + "\n" * 1_200_000, "plain text"]
    for text in texts:
        assert encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 1000, 400).tolist()
    held = packing.difference(sizes, 16)
    assert sorted(i for w in held for i in w) == list(range(400))
    loads = [sum(sizes[i] for i in w) for w in held]
    assert max(loads) - min(loads) < 50


def test_neighbours_found_and_odd_vectors_left_out(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 8)))]
    rows += [(1000 + i, [1.0] * 8) for i in range(30)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0]), (2005, [])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    ids, matrix, hits = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), 0
    for query in [i for i in ids if i % 50 == 0]:
        away = np.sqrt(((matrix - matrix[ids == query]) ** 2).sum(axis=1))
        away[ids == query] = np.inf
        best = ids[np.lexsort((ids, away))[:10]].tolist()
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(got) == 10
        hits += len(set(got) & set(best))
        if query == 1000:
            assert got == list(range(1001, 1011))
    assert hits >= 0.9 * 10 * len([i for i in ids if i % 50 == 0])


def test_identifiers_in_usual_forms_and_by_context(spark, none):
    # Made-up addresses and numbers.
    rows = [(i, f"write to a.b{i}@mail.example.com or callme +1 (555) 555-{1000 + i} é", "en", "a", 0) for i in range(20)]
    rows += [(50, "please callme 555 123 4567 soon", "en", "a", 0), (51, "total 555 123 9999 items", "en", "a", 0), (52, None, "en", "a", 0)]
    rows += [(53, "@@ 1.2.3.4.5.6.7.8 300.1.1.1 or 4111 1111 1111 1111 x@y 9" + "9" * 5000, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert [pii.KINDS[s.kind] for s in got[3].spans] == ["email", "phone"]
    assert [(s.kind, s.begin, s.end) for s in got[50].more] == [(3, 14, 26)]
    assert not got[51].more and not got[52].spans
    assert [s.kind for s in got[53].spans] == [1, 1, 2]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[3] == "write to [email] or callme [phone] é" and masked[50] == "please callme [phone] soon" and masked[52] is None
    assert pii.personal_data(none).count() == 0


def test_punctuation_beside_identifiers_is_no_pattern(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"office{i} +1 555 123 {4000 + i}, room{i} and host 10.0.0.{i}", "en", "a", 0) for i in range(12)]
    rows += [(50, "the war of 1939-1945, and after", "en", "a", 0), (51, "a stand-alone , here , and , there", "en", "a", 0)]
    rows += [(52, "at host 10[.]0[.]0[.]77", "en", "a", 0), (53, "é host: 2001:db8::7 is up", "en", "a", 0), (54, "time 12:30:45 or 10-0-0-9", "en", "a", 0)]
    got = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.more] for r in pii.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[50] == [] and got[54] == []
    assert got[52] == [(1, 8, 23)] and got[53] == [(1, 8, 19)]


def test_reworded_license_notice(spark, none):
    text = "é intro\nLicensed under the  APACHE license, version 2.0!\nmore. Permission is hereby granted, free of charge, to any person"
    rows = [(1, text, None, None, 0), (2, None, None, None, 0), (3, "a license to drive", None, None, 0)]
    got = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.license, text[r.start : r.end]) for r in got] == [(1, "Apache-2.0", "Licensed under the  APACHE license, version 2.0")]
    assert licenses.find_licenses(none).count() == 0


def test_similar_licenses_are_told_apart():
    index = licenses.Index(licenses.all_templates())
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as"
    gnu += " published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    notices = {"Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0", gnu: "GPL-2.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0"}
    notices |= {"Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under the Apache License, Version 2.0": "Apache-2.0"}
    for text, name in notices.items():
        assert [m[0] for m in index.matches(text.encode(), 0.8)] == [name]
    for name in licenses.FULL_TEXTS:
        text = licenses.all_templates()[name][-1]
        found = index.matches(f"{text} {'other words here ' * 50} {text}".encode(), 0.8)
        assert [(m[0], m[1] > 0.95) for m in sorted(found, key=lambda m: m[2])] == [(name, True)] * 2
