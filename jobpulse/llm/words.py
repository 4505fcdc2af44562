"""Words of whole texts, natively and as hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_CUT = r"[\x20\x09-\x0D]+"

# Bytes hashed at a time; longer texts are cut at white space.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words(text: str | Column) -> Column:
    """The words of a text, in order; none for NULL or blank text."""
    column = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(column, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _CUT)
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE.encode())] = False
_AS_IS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CASED = _AS_IS.copy()
_LOWER_CASED[ord("A") : ord("Z") + 1] = _AS_IS[ord("a") : ord("z") + 1]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _powers:
        if size > PIECE_BYTES:
            _powers.pop(max(_powers, default=0), None)
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[size] = (both[0], both[1])
    return _powers[size]


def _pieces(raw: np.ndarray, is_word: np.ndarray):
    start = 0
    while start < len(raw):
        end = min(start + PIECE_BYTES, len(raw))
        while end < len(raw):
            gaps = np.flatnonzero(~is_word[raw[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            end = min(end + PIECE_BYTES, len(raw))
        yield start, raw[start:end]
        start = end


def located_words(
    text: bytes | memoryview | None, lower: bool = True, is_word: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a UTF-8 text, in order, and where in its
    bytes the word starts and ends.  ``lower`` takes A-Z as a-z; ``is_word``
    tells for each byte whether it belongs to a word.  Equal words have equal
    hashes in every process."""
    table = _LOWER_CASED if lower else _AS_IS
    found, first, last = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at, raw in _pieces(np.frombuffer(text or b"", np.uint8), is_word):
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = is_word[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _power_tables(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(table[raw] * power[: len(raw)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        first.append(starts + at)
        last.append(ends + at)
    return np.concatenate(found), np.concatenate(first), np.concatenate(last)


def word_hashes(text: bytes | memoryview | None, lower: bool = True) -> np.ndarray:
    """The hashes of ``located_words``."""
    return located_words(text, lower)[0]


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles, as sorted 64-bit hashes.  A text
    of fewer words has one shingle, its whole sequence; without words, none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        joined = joined * _BASE + hashes[k : len(hashes) - width + 1 + k]
    # Faster than np.unique on sets of this size.
    joined = np.sort(mix(joined))
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def utf8_texts(column: pa.Array):
    """The UTF-8 bytes of every text of an Arrow string column, without
    copying; None for NULL."""
    if column.type != pa.string():
        column = column.cast(pa.string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else []
    view = memoryview(data) if data is not None else memoryview(b"")
    for i, valid in enumerate(column.is_valid().to_pylist()):
        yield view[ends[i] : ends[i + 1]] if valid else None
