"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte (A-Z as a-z, white space as one space,
an end mark last).  Its states are contexts of up to ``DEPTH`` bytes.  A
context is a candidate if it makes up at least ``RARE`` of the training text,
which bounds the tree however large the corpus is, and it is retained if what
follows it diverges enough from what follows its own suffix.  Every state's
next-byte distribution is smoothed with that of the next shorter one, and a
byte is scored in the state of the longest retained suffix before it.

Beside it stands a plain word model: each word's share of the training words,
plus one.  Its counts grow with the corpus.  Frequent words, of which there
can be only so many, go to every task; the others are looked up by a join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from jobpulse.llm.words import WHITE_SPACE, mix, utf8_texts, word_hashes
from jobpulse.sources.tables import materialize, run_dir

DEPTH = 6
RARE = 5e-6
# Least gain, in nats over the whole training text, of a retained context.
GAIN = 20.0
# Weight of the shorter context's distribution, in observations.
PRIOR = 4.0
FREQUENT_WORD = 4e-6
PIECE = 1 << 18
_END = 10
_END_WORD = mix(np.array([_END], np.uint64))

_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[ord("A") : ord("Z") + 1] += 32
_SYMBOL[list(WHITE_SPACE.encode())] = 32


def symbols(text: memoryview | None) -> np.ndarray:
    """The bytes the model reads: words, each with a space after it, and the end mark."""
    code = _SYMBOL[np.frombuffer(text or b"", np.uint8)]
    blank = code == 32
    code = code[~(blank & np.concatenate([[True], blank[:-1]]))] if len(code) else code
    tail = [_END] if not len(code) or code[-1] == 32 else [32, _END]
    return np.concatenate([code, np.array(tail, np.uint8)])


def _pieces(code: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """``code`` in pieces with the ``DEPTH`` bytes before each; the text starts
    after end marks."""
    padded = np.concatenate([np.full(DEPTH, _END, np.uint8), code])
    for start in range(0, len(code), PIECE):
        yield padded[start : start + PIECE + DEPTH], min(PIECE, len(code) - start)


def _add(kept: tuple[np.ndarray, np.ndarray], fresh: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, n = np.unique(np.concatenate(fresh), return_counts=True)
    if not len(kept[0]):
        return found, n
    keys = np.concatenate([kept[0], found])
    # A stable sort merges two sorted runs in linear time.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(np.concatenate([kept[1], n])[order], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word (by hash) and each run of DEPTH + 1 bytes occurs."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    kept, fresh, size = [none, none], ([], []), 0

    def rows():
        for kind in (0, 1):
            if fresh[kind]:
                kept[kind] = _add(kept[kind], fresh[kind])
                fresh[kind].clear()
            if len(kept[kind][0]) > 2_000_000 or last:
                keys, n = kept[kind]
                kept[kind] = none
                for start in range(0, len(keys), 100_000):
                    part = slice(start, start + 100_000)
                    columns = [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part]), pa.array(n[part])]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "item", "n"])

    last = False
    for batch in batches:
        for text in utf8_texts(batch.column("text")):
            fresh[0].append(np.concatenate([word_hashes(text), _END_WORD]).view(np.int64))
            for code, length in _pieces(symbols(text)):
                run = np.zeros(length, np.int64)
                for k in range(DEPTH + 1):
                    run = run << 8 | code[k : k + length]
                fresh[1].append(run)
                size += length
            if size > 1 << 21:
                yield from rows()
                size = 0
    last = True
    yield from rows()


@dataclass
class Tree:
    """A node is the place of its row in two tables, both read flat.  ``child[node +
    symbol]`` leads to the node whose context has one more byte before, always
    a later row; ``log10[node + symbol]`` holds the scores of the longest
    retained suffix of the node's context."""

    column: np.ndarray
    child: np.ndarray
    log10: np.ndarray
    states: int

    def score(self, text: memoryview | None) -> float:
        total = 0.0
        for code, length in _pieces(symbols(text)):
            seen = self.column[code]
            node = ahead = np.zeros(length, np.int32)
            for back in range(1, DEPTH + 1):
                ahead = self.child.take(ahead + seen[DEPTH - back : DEPTH - back + length])
                # The dead end comes before all contexts: from there on the node stays.
                node = np.maximum(node, ahead)
            total += float(self.log10.take(node + seen[DEPTH:]).sum(dtype=np.float64))
        return total


def grow_tree(contexts: dict[int, dict[int, tuple[np.ndarray, np.ndarray]]], gain: float = GAIN, prior: float = PRIOR) -> Tree:
    """The tree of ``contexts[length][context] = (next bytes, counts)``, where
    a context's latest byte is its lowest; the empty context is the root."""
    root = contexts.get(0, {}).get(0, (np.empty(0, np.int64), np.empty(0, np.int64)))
    used = np.union1d(root[0], [32, _END]).astype(np.int64)
    column = np.full(256, len(used), np.int32)
    column[used] = np.arange(len(used))
    width = len(used) + 1  # the last stands for any byte never seen
    flat = np.full(width, 1 / 256)
    counts = np.zeros(width)
    counts[column[root[0]]] = root[1]
    smooth = [(counts + prior * flat) / (counts.sum() + prior)] * 2
    place, child, scored = {(0, 0): 0}, [np.ones(width, np.int32), np.ones(width, np.int32)], [smooth[0]] * 2
    states = 1
    for length in range(1, DEPTH + 1):
        for context, (following, n) in sorted(contexts.get(length, {}).items()):
            suffix = place.get((length - 1, context & ((1 << 8 * (length - 1)) - 1)))
            if suffix is None:
                continue
            counts = np.zeros(width)
            counts[column[following]] = n
            total, shorter = counts.sum(), smooth[suffix]
            own = (counts + prior * shorter) / (total + prior)
            held = counts > 0
            retained = (counts[held] * np.log(counts[held] / total / scored[suffix][held])).sum() >= gain
            node = place[(length, context)] = len(child)
            child[suffix][column[context >> 8 * (length - 1)]] = node
            child.append(np.ones(width, np.int32))
            smooth.append(own)
            scored.append(own if retained else scored[suffix])
            states += bool(retained)
    return Tree(column, np.array(child) * np.int32(width), np.log10(np.array(scored)).astype(np.float32), states)


def _contexts(runs: DataFrame, total: int) -> dict:
    """Every context that is frequent enough, with what follows it: at most
    1 / RARE contexts a length."""
    found: dict[int, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
    for length in range(DEPTH + 1):
        cut = runs.select(F.col("item").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1)).alias("run"), "n")
        cut = cut.groupBy("run").agg(F.sum("n").alias("n"))
        after = cut.groupBy(F.shiftright("run", 8).alias("context")).agg(
            F.sum("n").alias("all"), F.collect_list(F.struct(F.col("run").bitwiseAND(F.lit(255)).alias("s"), "n")).alias("next")
        )
        rows = after.where(F.col("all") >= RARE * total).select("context", F.col("next.s").alias("s"), F.col("next.n").alias("n"))
        found[length] = {r["context"]: (np.array(r["s"], np.int64), np.array(r["n"], np.int64)) for r in rows.collect()}
    return found


def _score(model, end_count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, words, counts = model.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sums, rest, repeats = [], [], []
                for text in utf8_texts(part.column("text")):
                    every = word_hashes(text).view(np.int64)
                    own, n = np.unique(every, return_counts=True)
                    at = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
                    here = words[at] == own if len(words) else np.zeros(len(own), bool)
                    logs = float((n[here] * np.log10(counts[at[here]] + 1.0)).sum()) + float(np.log10(end_count + 1.0))
                    sums.append((len(every) + 1, int(n[here].sum()) + (end_count > 0), logs, tree.score(text)))
                    rest.append(own[~here])
                    repeats.append(n[~here])
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in rest])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int64))) for x in (rest, repeats)]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*sums), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), *columns, *lists],
                    ["doc_id", "row", "n_tokens", "known", "logs", "score", "rest", "repeats"],
                )

    return run


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens (words and one end), n_known
    (tokens of the training texts), train_tokens, base_score (the plain word
    model) and score (the suffix tree), both log10 probabilities.

    NULL texts count as empty and hold the end alone.  Repeated rows are scored
    alike; other columns are ignored.  With nothing to learn from, all bytes
    are equally likely.  An empty table gives no rows."""
    folder = run_dir(docs.sparkSession, "suffix_tree")
    counted = docs.where(train).select(F.col(text_col).alias("text")).mapInArrow(_count, "kind int, item long, n long")
    counted = materialize(counted.groupBy("kind", "item").agg(F.sum("n").alias("n")), f"{folder}/counts")
    totals = {r["kind"]: r for r in counted.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("items")).collect()}
    tokens, distinct = (totals[0]["n"], totals[0]["items"]) if 0 in totals else (0, 0)
    tree = grow_tree(_contexts(counted.where("kind = 1"), totals[1]["n"] if 1 in totals else 0))

    # At most 1 / FREQUENT_WORD words.
    frequent = counted.where("kind = 0").where(F.col("n") >= FREQUENT_WORD * tokens).select("item", "n").toPandas().sort_values("item")
    words, counts = frequent["item"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    end = counts[words == _END_WORD.view(np.int64)[0]]
    model = docs.sparkSession.sparkContext.broadcast((tree, words, counts))
    named = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    schema = StructType([named.schema["doc_id"]]).add("row", "long").add("n_tokens", "long").add("known", "long")
    schema = schema.add("logs", "double").add("score", "double").add("rest", ArrayType(LongType())).add("repeats", ArrayType(LongType()))
    scored = materialize(named.mapInArrow(_score(model, int(end.sum())), schema), f"{folder}/scores")

    rare = scored.select("row", F.explode(F.arrays_zip("rest", "repeats")).alias("w")).select("row", "w.rest", "w.repeats")
    others = counted.where("kind = 0").where(F.col("n") < FREQUENT_WORD * tokens).select("item", "n")
    found = rare.join(others, F.col("rest") == F.col("item")).groupBy(F.col("row").alias("of"))
    found = found.agg(F.sum("repeats").alias("more"), F.sum(F.col("repeats") * F.log10(F.col("n") + 1.0)).alias("more_logs"))
    joined = scored.drop("rest", "repeats").join(found, F.col("row") == F.col("of"), "left")
    share = F.log10(F.lit(float(tokens + distinct + 1)))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        "score",
    )
