"""The keys by which similar sets find each other, and the filters of the corpus
pipeline on rows with clashing names."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from jobpulse.llm.jaccard_join import PARITY_WORDS, Plan, _parity, one_of_each_group, open_lists, pairs_across
from jobpulse.llm.mixing import mixed_documents
from jobpulse.llm.pii import mask_personal_data

NONE = np.empty(0, np.uint64)


def some(rng: np.random.Generator, n: int) -> np.ndarray:
    return np.unique(rng.integers(0, 1 << 64, n, np.uint64))


@pytest.mark.parametrize(("num", "den"), [(4, 5), (9, 10)])
def test_similar_sets_of_all_sizes_share_a_key(num, den):
    rng, plan = np.random.default_rng(4), Plan(num, den)
    for n in [*range(1, 130), 200, 333, 900]:
        for _ in range(6):
            x = some(rng, n)
            # As different as similarity allows: some elements go, others come.
            gone = int(rng.integers(0, (den - num) * n // den + 1))
            kept = rng.permutation(x)[gone:]
            new = max(0, den * len(kept) // num - n)
            y = np.sort(np.concatenate([kept, some(rng, int(rng.integers(0, new + 1)))]))
            shared = len(np.intersect1d(x, y))
            assert den * shared >= num * (len(x) + len(y) - shared)
            common = np.sort(rng.choice(x, n // 3, replace=False))
            assert len(np.intersect1d(plan.keys(x, common), plan.keys(y, common)))


def test_unrelated_sets_share_no_list():
    rng, plan = np.random.default_rng(8), Plan(4, 5)
    for n in (10, 12, 20, 45, 70, 100):
        keys = Counter(key for _ in range(2000) for key in plan.keys(some(rng, n), NONE).tolist())
        assert max(keys.values()) == 1


# Made-up documents whose columns are named like those that the filters add.
NAMES = "doc_id long, text string, lang string, source string, _key string, _mark int, _copy int, row int, lang_pred string, n_chars int"
TEXT = "the river and the garden with other things that we saw in the morning light over there"


def rows(lang: str | None):
    return [(i, f"{TEXT} number {i} {i * 7} {i * 11} write to me{i}@example.org", lang, "ab"[i % 2], f"k{i}", i, i, i, "x", 1) for i in range(12)]


def test_filters_keep_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([*rows("en"), *rows("en")[:3], (50, None, None, None, "k", 1, 1, 1, "x", 0)], NAMES)
    same = {tuple(row) for row in docs.collect()}
    kept = one_of_each_group(docs, width=5, similarity=(4, 5))
    assert kept.columns == docs.columns and {tuple(row) for row in kept.collect()} == same and kept.count() == 13
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(row) for row in mixed.collect()} <= same
    masked = {row["doc_id"]: row for row in mask_personal_data(docs).collect()}
    assert masked[3]["text"].endswith("write to [email]") and masked[3]["_key"] == "k3" and masked[50]["text"] is None


def test_documents_stay_when_no_language_can_be_learned(spark):
    unlabelled = spark.createDataFrame(rows(None), NAMES)
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 12
    some_known = spark.createDataFrame([*rows("en")[:6], *rows(None)[6:], (60, "12 34", None, "a", "k", 1, 1, 1, "x", 0)], NAMES)
    found = corpus_pipeline.known_language(spark, some_known, "").collect()
    assert len(found) == 12 and {(row["lang"], row["lang_pred"]) for row in found} == {("en", "x")}


def test_sets_that_share_many_lists_are_compared_once(spark):
    # Sets 1 to 4 stand in 40 lists together, 3 and 4 in further ones; 1 and 2 are already connected.
    lists = {key: [1, 2, 3, 4, 100 + key] for key in range(40)} | {key: [3, 4, 100 + key] for key in range(40, 60)} | {60: [1, 2]}
    placed = [(key, min(sets), s, 1 if s == 2 else s) for key, sets in lists.items() for s in sets]
    info = [(s, 50 if s < 100 else 5000, 0, 0, 0, 0) for s in {row[2] for row in placed}]
    rest = open_lists(
        spark.createDataFrame(placed, "key long, hub long, set_id long, root long"),
        spark.createDataFrame(info, "set_id long, n_shingles long, p0 long, p1 long, p2 long, p3 long"),
    )
    found = Counter((row["a"], row["b"]) for row in pairs_across(rest, 4, 5).collect() if row["a"] < 100 > row["b"])
    assert found == dict.fromkeys([(1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], 1)


def test_lists_with_the_same_members_count_once(spark):
    placed = [(key, 1, s, s) for key in range(30) for s in (1, 2, 3)]
    info = [(s, 9, 0, 0, 0, 0) for s in (1, 2, 3)]
    rest = open_lists(
        spark.createDataFrame(placed, "key long, hub long, set_id long, root long"),
        spark.createDataFrame(info, "set_id long, n_shingles long, p0 long, p1 long, p2 long, p3 long"),
    )
    assert sorted((row["key"], row["set_id"], row["main"]) for row in rest.collect()) == [(0, 1, 1), (0, 2, 1), (0, 3, 1)]


def test_edited_copies_that_are_not_similar_are_told_apart_in_their_lists(spark):
    # Copies of one set, each with a tenth of its elements replaced: any two share about two thirds of all their elements.
    rng = np.random.default_rng(6)
    base, columns = some(rng, 400), ", ".join(f"p{k} long" for k in range(PARITY_WORDS))
    copies = [np.concatenate([rng.permutation(base)[:360], some(rng, 40)]) for _ in range(60)]
    info = [(s, 400, *_parity(copy).tolist()) for s, copy in enumerate(copies, 1)]
    info += [(100, 400, *_parity(np.concatenate([copies[7][:380], some(rng, 20)])).tolist())]
    rest = open_lists(
        spark.createDataFrame([(1, 1, row[0], row[0]) for row in info], "key long, hub long, set_id long, root long"),
        spark.createDataFrame(info, f"set_id long, n_shingles long, {columns}"),
    )
    found = {(row["a"], row["b"]) for row in pairs_across(rest, 4, 5).collect()}
    assert (8, 100) in found and len(found) < 20
