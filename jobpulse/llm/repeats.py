"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a least period q, so that words q
apart are the same, that no neighbouring word extends.  Runs of at least four
periods are found whole, in time that grows little faster than the text:

* Periods below ``SHORT`` are found by comparing the text with itself, shifted
  by each of them.
* Longer ones are found scale by scale.  For periods from w to 2w - 1, every
  2w words in a row get a fingerprint, and the least fingerprint of every w
  neighbouring ones marks a place.  As windows one period apart hold the same
  words, their marks stand one period apart too, and no equal fingerprint lies
  between them: it would give the run a shorter period.  So each mark and the
  last one with the same fingerprint are a seed, which is extended word by word.

The texts of a batch are laid end to end, with a value of its own after each,
and searched together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobpulse.llm.words import located_words, mix, utf8_texts

# Periods below this are scanned one by one; a power of two.
SHORT = 8
# Texts are searched together up to about this many bytes.
PART_BYTES = 4 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN_FIELDS = ["start", "length", "period"]


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    blocks = -(-len(values) // width)
    padded = np.concatenate([values, np.full(blocks * width - len(values), values[-1])]).reshape(blocks, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    behind = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(values) - width + 1
    return best(behind[:windows], ahead[width - 1 : width - 1 + windows])


def _seeds(prints: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Marked places, and how far ahead the next mark with the same
    fingerprint is, where that is from ``width`` to twice as far."""
    least = _sliding(prints, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    marks = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == prints)
    order = marks[np.argsort(prints[marks], kind="stable")]
    ahead = np.diff(order)
    found = (prints[order[1:]] == prints[order[:-1]]) & (ahead >= width) & (ahead < 2 * width)
    return order[:-1][found], ahead[found]


def _agreement(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two sequences have in common before they differ."""
    done, step, most = 0, 64, min(len(x), len(y))
    while done < most:
        end = min(done + step, most)
        differ = x[done:end] != y[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return most


def periodic_runs(words: np.ndarray, sizes: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words
    and ``min_repeats`` periods, by start.  ``words`` holds texts end to end,
    each followed by a value found nowhere else; ``sizes`` are their lengths
    with that value."""
    if min_repeats < 4:
        raise ValueError("runs of fewer than four periods may be missed")
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, length: int, period: int) -> None:
        # A multiple of the period gives the same stretch.
        if length >= max(min_length, min_repeats * period):
            found[start, length] = min(period, found.get((start, length), period))

    for period in range(1, min(SHORT, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(min_length, min_repeats * period)
        for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
            keep(start, length, period)

    at, prints, covered = np.arange(len(words)), words, 1
    width = SHORT
    while True:
        # Only texts long enough for runs of this scale go on.
        enough = sizes > min_repeats * width
        if not enough.any():
            break
        if not enough.all():
            stay = np.repeat(enough, sizes)
            at, prints, sizes = at[stay], prints[stay], sizes[enough]
        while covered < 2 * width:
            prints = mix(prints * _FACTOR + np.concatenate([prints[covered:], prints[:covered]]))
            covered *= 2
        places, ahead = _seeds(prints, width)
        order = np.argsort(at[places])
        passed: dict[int, int] = {}
        for place, period in zip(at[places[order]].tolist(), ahead[order].tolist()):
            if place < passed.get(period, 0):
                continue
            after = _agreement(words[place:], words[place + period :])
            before = _agreement(words[:place][::-1], words[: place + period][::-1])
            passed[period] = place + after
            keep(place - before, before + after + period, period)
        width *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _parts(texts: Iterator) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(bytes(text or b""))
        size += len(part[-1])
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search(texts: list[bytes], min_length: int, min_repeats: int) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Each text's number of words, its runs and its words without repeats."""
    hashes, begins, _ = located_words(b"\n".join(texts), lower=False)
    ends = np.searchsorted(begins, np.cumsum([len(text) + 1 for text in texts]))
    sizes = np.diff(ends, prepend=0)
    own = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _FACTOR + np.uint64(1))
    runs = periodic_runs(np.insert(hashes, ends, own), sizes + 1, min_length, min_repeats)
    of = np.searchsorted(ends + np.arange(1, len(texts) + 1), [run[0] for run in runs], side="right")
    runs_of: dict[int, list[tuple[int, int, int]]] = {}
    for number, (start, length, period) in zip(of.tolist(), runs):
        first = int(ends[number - 1]) + number if number else 0
        runs_of.setdefault(number, []).append((start - first, length, period))
    for number, text in enumerate(texts):
        words, held = text.split(), runs_of.get(number, [])
        if held:
            kept = np.ones(len(words), bool)
            for start, length, period in held:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield int(sizes[number]), held, b" ".join(words)


def _find(min_length: int, min_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _parts(utf8_texts(batch.column("text"))):
                numbers, runs, texts = zip(*_search(part, min_length, min_repeats))
                held = [[dict(zip(_RUN_FIELDS, run)) for run in of] for of in runs]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN_FIELDS]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(part)),
                        pa.array(numbers, pa.int64()),
                        pa.array(held, kind),
                        pa.array(texts, pa.binary()).cast(pa.string(), safe=False),
                    ],
                    [batch.schema.names[0], "n_words", "runs", "collapsed"],
                )
                done += len(part)

    return run


def repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, its ``runs`` (start,
    length and period, in words from 0) by start and period, and ``collapsed``,
    its words joined by a space without those that a run repeats.

    A NULL or blank text has no words, no runs and an empty ``collapsed``.
    Repeated rows and NULL ids are answered row by row; other columns are
    ignored.  An empty table gives no rows."""
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = StructType([StructField(name, LongType()) for name in _RUN_FIELDS])
    schema = StructType(
        [
            named.schema["id"],
            StructField("n_words", LongType()),
            StructField("runs", ArrayType(run)),
            StructField("collapsed", StringType()),
        ]
    )
    return named.mapInArrow(_find(min_length, min_repeats), schema).withColumnRenamed("id", id_col)
