"""Text operators over whole tables against plain-Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobpulse.llm import language, mixing, pii, quality, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def test_symbols_are_counted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    got = Counter((r.doc_id, r.n_symbols) for r in quality.text_measures(docs).collect())
    assert got == Counter((r["doc_id"], len(re.findall(r"[#*$%&|<>]", r["text"] or ""))) for r in rows(tables, "documents"))


def test_sources_take_what_their_weights_ask_for(spark, tables):
    docs = rows(tables, "documents")
    sizes = {}
    for r in docs:
        sizes.setdefault(r["source"], []).append(len(WORD.findall(r["text"] or "")))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    # Fill sources up to three times their size, one after another, until the rest fits.
    target, left = {}, sum(map(sum, sizes.values()))
    while True:
        open_ = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * sum(sizes[s])]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 3.0 * sum(sizes[s])
            left -= target[s]
    got = mixing.mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r["doc_id"], len(WORD.findall(r["text"] or ""))) for r in docs)
    for s in names:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {sum(sizes[s])}
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 2 * max(sizes[s])


def plain_profile(texts: list[str], size: int) -> list[int]:
    """The most frequent letter n-grams, as ``language`` numbers them."""
    found = Counter()
    for text in texts:
        word = []
        for c in [*text.lower(), " "]:
            if c.isalpha():
                word.append(ord(c))
            elif word:
                edged = [0, *word, 0]
                found.update(word)
                found.update(a << 21 | b for a, b in zip(edged, edged[1:]))
                found.update((a << 21 | b) << 21 | c for a, b, c in zip(edged, edged[1:], edged[2:]))
                word = []
    return sorted(found, key=lambda g: (-found[g], g))[:size]


def test_languages_by_plain_profiles(spark, tables):
    docs, size = rows(tables, "documents"), 400
    known = {}
    for r in docs:
        if r["lang"] is not None and r["text"] is not None and (r["doc_id"] or 0) % 4:
            known.setdefault(r["lang"], []).append(r["text"])
    profiles = {lang: {g: i for i, g in enumerate(plain_profile(texts, size))} for lang, texts in sorted(known.items())}
    want = Counter()
    for r in docs:
        own, best = plain_profile([r["text"] or ""], size), ("und", 0.0)
        for lang, places in profiles.items() if own else ():
            away = sum(min(abs(places.get(g, i + size) - i), size) for i, g in enumerate(own))
            score = 1 - away / (size * len(own))
            if best[0] == "und" or score > best[1]:
                best = lang, score
        want[(r["doc_id"], best[0], round(best[1], 9))] += 1
    train = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 0
    got = language.identify_languages(spark.read.parquet(f"{tables}/documents.parquet"), train, profile_size=size)
    assert Counter((r.doc_id, r.lang_pred, round(r.score, 9)) for r in got.collect()) == want


def test_archived_pages_refer_to_the_last_equal_one(spark, tables):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in rows(tables, "pages")]
    last = {}
    for key, payload in pages:
        last[payload] = max(key, last.get(payload, key))
    want = Counter()
    for key, payload in pages:
        digest, first = base64.b32encode(hashlib.sha1(payload).digest()).decode(), key == last[payload]
        want[(key, len(payload), digest, "response" if first else "revisit", None if first else last[payload])] += 1
    assert Counter(tuple(r) for r in queries.archived_pages(spark, tables).collect()) == want


FORMS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and checks(re.sub("[ -]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def checks(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def test_personal_data_by_its_expressions(tables):
    # Made-up texts beside those of the tables.
    odd = ["a@b.c.d@e.f", "..@x.y", "1.2.3.4.5.6.7.8.9", "0001.2.3.4 999.1.1.1", "+1 (555) 010-9999)", "4111-1111 1111-1111-", "é a@é.b x@y-.z"]
    for text in [*odd, *[r["text"] or "" for r in rows(tables, "documents")]]:
        want = [(kind, *m.span()) for kind, (form, fits) in enumerate(FORMS) for m in re.finditer(form, text) if fits(m[0])]
        assert sorted(pii.fixed_forms(text)) == want
