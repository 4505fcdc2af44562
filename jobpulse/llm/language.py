"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, in order.
A text is profiled the same way and compared with every language: each of its
n-grams counts how far it is out of place in the language's list, or the most
possible if it is not there.  The language with the least sum wins.

Profiles are learned from a sample of at most about ``sample_texts`` texts a
language, counted in Spark.  Prediction reads every text as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
PIECE = 1 << 20
_BITS = 21
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    if not _letters:
        _letters.append(np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000))
    return _letters[0]


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams (n = 1 to 3, inside words and at their edges) of a
    text as integers, and how often each occurs."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    text = (text or "").lower()
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end].isalpha():
            end += 1
        piece, start = text[start:end], end
        code = _letter_table()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        code = np.concatenate([[0], code, [0]])
        code = code[np.concatenate([[True], (code[1:] != 0) | (code[:-1] != 0)])]
        two = code[:-1] << _BITS | code[1:]
        three = (two[:-1] << _BITS | code[2:])[code[1:-1] != 0]
        found, n = np.unique(np.concatenate([code[code != 0], two, three]), return_counts=True)
        if len(grams):
            grams, place = np.unique(np.concatenate([grams, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        else:
            grams, counts = found, n
    return grams, counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, dict[int, int]] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            own = total.setdefault(lang, {})
            for gram, n in zip(*(x.tolist() for x in gram_counts(text.as_py()))):
                own[gram] = own.get(gram, 0) + n
    for lang, own in total.items():
        columns = [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.int64()), pa.array(own.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, sample_texts: int = 1000, profile_size: int = 400) -> dict[str, np.ndarray]:
    """The profile of each language of ``labelled`` (lang, text, pick), where
    ``pick`` is a number that chooses the sample.  Holds ``profile_size``
    integers a language."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r["lang"]: min(1.0, sample_texts / r["n"]) for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("pick"), F.lit(1 << 30)) < share * float(1 << 30)).select("lang", "text")
    counted = sample.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= profile_size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def nearest_language(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[str, float]:
    """The language whose profile is nearest, and 1 minus its distance as a
    share of the largest possible.  ``profiles`` have their n-grams sorted,
    with ranks beside them."""
    own = ranked(*gram_counts(text), size)
    if not len(own) or not profiles:
        return UNKNOWN, 0.0
    rank, best = np.arange(len(own)), (UNKNOWN, -1.0)
    for lang, (grams, places) in profiles.items():
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        away = np.where(grams[at] == own, np.minimum(np.abs(places[at] - rank), size), size)
        score = 1 - float(away.sum()) / (size * len(own))
        if score > best[1]:
            best = lang, score
    return best


def _predict(profiles: dict[str, np.ndarray], size: int):
    lists = {lang: (np.sort(p), np.argsort(p)) for lang, p in sorted(profiles.items()) if len(p)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_language(text.as_py(), lists, size) for text in batch.column("text")]
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *added], ["row", "lang_pred", "score"])

    return run


def label_rows(
    docs: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 1000,
    profile_size: int = 400,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """``row`` (the columns ``keep`` of ``docs``, or all), lang_pred and score
    (0 to 1) for every document.

    Profiles come from the rows where ``train`` holds and text and language
    are known.  A text without letters, and any text if nothing could be
    learned, is ``und`` with score 0.  Equal scores go to the language first
    by name.  Repeated rows are predicted alike.  An empty table gives no rows."""
    labelled = docs.where(train).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("pick"))
    profiles = learn_profiles(labelled, sample_texts, profile_size)
    named = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([named.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return named.mapInArrow(_predict(profiles, profile_size), schema)


def identify_languages(docs: DataFrame, train: Column, id_col: str = "doc_id", **settings) -> DataFrame:
    """doc_id, lang_pred and score of every document, as ``label_rows`` has them."""
    return label_rows(docs, train, id_col, keep=(id_col,), **settings).select(F.col(f"row.{id_col}").alias("doc_id"), "lang_pred", "score")
