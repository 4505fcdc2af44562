"""Pack tokenised documents into sequences of one length with hardly any padding.

A document's ids are cut into full windows; what is left of each is shared out
by Karmarkar-Karp differencing: every remainder starts as a partition of its
own, and the two partitions with the largest imbalance merge again and again,
the fullest windows of one with the emptiest of the other, until near-equal
windows are left.  There are as many windows as the ids need.  Documents may be
cut anywhere, so the few ids by which a window still stands over its share move
to windows with room, and no window has to be added.

A task handles its documents in groups of ``GROUP`` windows, so memory does not
grow with the input, and only a task's last group has padding."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

GROUP = 64
END_ID = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken gives up on a run of white space about ten times as long.
_LONG_BLANK = 100_000
_encoders: dict[int, Callable[[str], list[int]]] = {}


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others, in order, as the characters from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def encoder(definition: str) -> Callable[[str], list[int]]:
    """The encoder of a tokenizer file's text.  A plain byte-level BPE whose
    merges stand in the order of their ids runs in ``tiktoken``, several times
    as fast with the same ids; any other in ``tokenizers``, and so do texts that
    name an added token or hold a very long run of white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    spec = json.loads(definition)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocabulary = model.get("vocab", {})
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    merged = [vocabulary.get("".join(pair), -1) for pair in pairs]
    plain = model.get("type") == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
    if plain and not spec.get("normalizer") and merged == sorted(merged):
        import tiktoken

        added = {t["content"] for t in spec.get("added_tokens", [])}
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        fast = tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: whole(text) if any(t in text for t in added) or _long_blank(text) else fast(text)
    return whole


def _long_blank(text: str) -> bool:
    return len(text) > _LONG_BLANK and any(m.end() - m.start() > _LONG_BLANK for m in re.finditer(r"\s+", text))


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp: share items out over ``windows`` with near-equal sums.
    Returns the indices of each window's items."""
    order, heap = count(), []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-size, next(order), loads, [[] for _ in range(windows - 1)] + [[i]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a, mine), (_, _, b, theirs) = heapq.heappop(heap), heapq.heappop(heap)
        loads, held = a + b[::-1], [x + y for x, y in zip(mine, reversed(theirs))]
        by_load = np.argsort(loads, kind="stable")
        loads = loads[by_load]
        loads -= loads[0]
        heapq.heappush(heap, (-int(loads[-1]), next(order), loads, [held[k] for k in by_load]))
    return heap[0][3] if heap else [[] for _ in range(windows)]


Piece = tuple[object, int, np.ndarray, int]  # id, start, ids, ids of the document


def share_out(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """``pieces`` in as few windows of at most ``length`` ids as hold them, all
    of nearly the same size."""
    total = sum(len(p[2]) for p in pieces)
    if not total:
        return []
    windows = -(-total // length)
    held = [[pieces[i] for i in w] for w in difference([len(p[2]) for p in pieces], windows)]
    share, extra = divmod(total, windows)
    held.sort(key=lambda w: -sum(len(p[2]) for p in w))
    moved: list[Piece] = []
    for k, window in enumerate(held):
        over = sum(len(p[2]) for p in window) - (share + (k < extra))
        while over > 0:
            key, start, ids, whole = window.pop()
            keep = max(0, len(ids) - over)
            if keep:
                window.append((key, start, ids[:keep], whole))
            moved.append((key, start + keep, ids[keep:], whole))
            over -= len(ids) - keep
        while over < 0:
            key, start, ids, whole = moved.pop()
            take = min(-over, len(ids))
            window.append((key, start, ids[:take], whole))
            if take < len(ids):
                moved.append((key, start + take, ids[take:], whole))
            over += take
    return held


def _pack(definition, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = definition.value
        if hash(text_of) not in _encoders:
            _encoders[hash(text_of)] = encoder(text_of)
        encode = _encoders[hash(text_of)]
        task = TaskContext.get()
        number = count((task.partitionId() if task else 0) << 33)
        open_pieces: list[Piece] = []
        waiting = 0
        for batch in batches:
            names = batch.schema.names[0]
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for key, text in zip(part.column(0), part.column(1)):
                    ids = np.array([*encode(text.as_py() or ""), END_ID], np.uint32)
                    full = len(ids) // length * length
                    for start in range(0, full, length):
                        rows.append((key, start, ids[start : start + length], len(ids), next(number), 0))
                    if full < len(ids):
                        open_pieces.append((key, full, ids[full:], len(ids)))
                        waiting += len(ids) - full
                    if waiting >= GROUP * length:
                        key_, start, last, whole = open_pieces.pop()
                        spare = waiting - GROUP * length
                        open_pieces.append((key_, start, last[: len(last) - spare], whole))
                        rows += _placed(open_pieces, length, number)
                        open_pieces = [(key_, start + len(last) - spare, last[len(last) - spare :], whole)] if spare else []
                        waiting = spare
                if rows:
                    yield _batch(rows, names, batch.schema.field(0).type)
        if open_pieces:
            yield _batch(_placed(open_pieces, length, number), names, batch.schema.field(0).type)

    return run


def _placed(pieces: list[Piece], length: int, number: Iterator[int]) -> list[tuple]:
    rows = []
    for window in share_out(pieces, length):
        sequence, offset = next(number), 0
        for key, start, ids, whole in window:
            rows.append((key, start, ids, whole, sequence, offset))
            offset += len(ids)
    return rows


def _batch(rows: list[tuple], name: str, kind: pa.DataType) -> pa.RecordBatch:
    key, start, ids, whole, sequence, offset = zip(*rows)
    longs = [pa.array(x, pa.int64()) for x in (start, [len(i) for i in ids], whole, sequence, offset)]
    columns = [pa.array([k.as_py() for k in key], kind), *longs, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [name, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024
) -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` (ids of the document, end included),
    ``sequence_id``, ``offset`` in that sequence and the ``ids`` as
    little-endian unsigned 32-bit integers.

    A NULL or empty text is its end id alone.  Repeated rows are packed each
    for itself; other columns are ignored.  An empty table gives no rows.  The
    driver reads ``tokenizer_file`` and sends its text to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    named = docs.select(id_col, text_col)
    longs = [StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    return named.mapInArrow(_pack(definition, length), StructType([named.schema[0], *longs]).add("ids", "binary"))
