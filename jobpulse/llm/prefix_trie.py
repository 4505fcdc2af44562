"""The trie of conversations that begin alike, built in sorted shards.

A node stands for one way to begin: a sequence of turns that at least one
conversation starts with.  Conversations are sorted by their turns and dealt
into ranges of about equal size.  Ranges meet at splitters, conversations from a
bounded sample.  Only beginnings of a splitter can lie in several ranges; these
nodes, the skeleton, are known in advance and small: no more than the turns of
all splitters.

Each range is read once, in order, and finishes all its other nodes.  To the
skeleton it adds what it holds: partial counts that are summed per node and then
carried up the skeleton.  Conversations that are equal are sorted by id, so even
one that a third of all are copies of is spread over many ranges.

Turns are known by 128 bits of a digest; texts are never shuffled."""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.sources.tables import materialize, run_dir

# Conversations sampled for each range, to choose where ranges meet.
SAMPLED = 20
TURN_BYTES = 16
# Finished nodes are handed on in batches of about this many.
BATCH = 10_000

# Sorts after all ids; stands for a NULL one.
_NO_ID = 1 << 63

_NODE = pa.schema(
    [
        ("skeleton", pa.int64()),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("above", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("size", pa.int64()),
        ("ends", pa.list_(pa.int64())),
    ]
)
_NODE_DDL = (
    "skeleton long, conv_id long, depth long, above long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, size long, ends array<long>"
)
_TRIE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """``nodes``: conv_id (the least of the node's conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (characters
    that the subtree's turns hold only once).  conv_id and depth name a node.

    ``ends``: the conversations that end at a node, in lists in ascending order;
    a node's lists follow each other by their first id."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(turns: DataFrame) -> DataFrame:
    """Conversations from a table of conv_id, turn, role and text: one row for
    each, with its ``messages`` (role, text) by turn, NULL first.

    Turns of one number are ordered by role and text, and repeated rows stay.
    A NULL role or text becomes empty."""
    message = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("m"))
    return gathered.select("conv_id", F.transform("m", lambda m: F.struct(m["role"], m["text"])).alias("messages"))


def _paths(conversations: DataFrame, id_col: str, messages_col: str) -> DataFrame:
    """Each conversation as the digests of its turns, and their lengths."""

    def part(message, name: str):
        return F.coalesce(message[name], F.lit(""))

    def digest(message):
        role = part(message, "role")
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, part(message, "text")), 256), 1, 2 * TURN_BYTES)

    messages = F.coalesce(messages_col, F.array())
    return conversations.select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(messages, digest), "")).alias("path"),
        F.transform(messages, lambda m: F.length(part(m, "text"))).alias("sizes"),
    )


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where ranges meet: at most ``shards`` - 1 of a sample of conversations."""
    share = min(1.0, SAMPLED * shards / max(1, paths.count()))
    sample = paths.sample(share, 1) if share < 1 else paths
    found = sorted((bytes(row["path"]), _NO_ID if row["id"] is None else row["id"]) for row in sample.select("path", "id").toLocalIterator())
    return sorted({found[i * len(found) // shards] for i in range(1, shards)}) if found else []


class Skeleton:
    """The trie of the splitters' paths, as (node, digest of a turn) -> node."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths = [-1], [0]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                step = (node, path[at : at + TURN_BYTES])
                if step not in self.below:
                    self.below[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.below[step]


def _deal(splitters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("id").to_pylist())
            shard = [bisect.bisect_right(splitters.value, (path, _NO_ID if i is None else i)) for path, i in keys]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    return run


class _Open:
    """A node whose conversations are still being read."""

    __slots__ = ("skeleton", "size", "least", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size, self.least = skeleton, size, _NO_ID
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int | None] = []
        self.waiting: list[dict] = []


def _build(skeleton):
    """Read one range in order; give its finished nodes, and its share of the
    skeleton's nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below, done = skeleton.value.below, []
        stack, last = [_Open(0, 0)], b""

        def close() -> None:
            node, depth = stack.pop(), len(stack)
            least = None if node.least == _NO_ID else node.least
            row = {"skeleton": node.skeleton, "conv_id": least, "depth": depth, "n_convs": node.convs, "n_children": node.children}
            row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "size": node.size, "ends": node.ends}
            if node.skeleton is not None:
                done.append(row)
                return
            row["n_leaves"] = node.leaves or 1
            row["saved_tokens"] += (node.convs - 1) * node.size
            for child in node.waiting:
                child["parent_conv_id"] = least
            done.extend(node.waiting)
            parent = stack[-1]
            parent.children += 1
            parent.leaves += row["n_leaves"]
            parent.saved += row["saved_tokens"]
            if parent.skeleton is None:
                parent.waiting.append(row)
            else:
                row["above"] = parent.skeleton
                done.append(row)

        for batch in batches:
            for path, number, sizes in zip(*[batch.column(c).to_pylist() for c in ("path", "id", "sizes")]):
                shared = 0
                while shared < len(stack) - 1 and path.startswith(last[shared * TURN_BYTES : (shared + 1) * TURN_BYTES], shared * TURN_BYTES):
                    shared += 1
                while len(stack) - 1 > shared:
                    close()
                for depth in range(shared, len(sizes)):
                    above = stack[-1].skeleton
                    step = path[depth * TURN_BYTES : (depth + 1) * TURN_BYTES]
                    stack.append(_Open(None if above is None else below.get((above, step)), sizes[depth]))
                last = path
                for node in stack:
                    node.convs += 1
                    node.least = min(node.least, _NO_ID if number is None else number)
                stack[-1].ends.append(number)
                if len(done) >= BATCH:
                    yield pa.RecordBatch.from_pylist(done, _NODE)
                    done.clear()
        while stack[-1].convs and len(stack) > 1:
            close()
        if stack[0].convs:
            close()
        yield pa.RecordBatch.from_pylist(done, _NODE)

    return run


def _finish(skeleton: Skeleton, partial: DataFrame) -> list[tuple]:
    """The skeleton's nodes, with what their subtrees hold."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    found = partial.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *sums)
    held = {row["skeleton"]: row.asDict() for row in found.toLocalIterator()}
    # Nodes stand after their parents.
    for node in sorted(held, reverse=True):
        row, parent = held[node], held.get(skeleton.parents[node])
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    names = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parents = {node: held.get(skeleton.parents[node], {}).get("conv_id") for node in held}
    return [(node, skeleton.depths[node], parents[node], *[row[c] for c in names]) for node, row in held.items()]


def prefix_trie(
    conversations: DataFrame, id_col: str = "conv_id", messages_col: str = "messages", shards: int | None = None
) -> Trie:
    """The trie of ``conversations``: one row each, with an integer id and an
    array of messages (role, text).  It is built in ``shards`` ranges, by default
    as many as the session has shuffle partitions.

    The root, at depth 0, holds every conversation; one without turns, or with
    NULL for them, ends there.  A NULL role or text is empty.  Repeated rows are
    conversations of their own.  A NULL id names a node only if all its ids are
    NULL.  Other columns are ignored.  An empty table has no nodes."""
    spark, folder = conversations.sparkSession, run_dir(conversations.sparkSession, "prefix_trie")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = materialize(_paths(conversations, id_col, messages_col), f"{folder}/paths")
    splitters = _splitters(paths, shards)
    skeleton = Skeleton(splitters)

    dealt = paths.mapInArrow(_deal(spark.sparkContext.broadcast(splitters)), "shard int, id long, path binary, sizes array<int>")
    ordered = dealt.repartitionById(shards, "shard").sortWithinPartitions("path", F.col("id").asc_nulls_last())
    built = ordered.mapInArrow(_build(spark.sparkContext.broadcast(skeleton)), _NODE_DDL)
    built = materialize(built, f"{folder}/nodes")

    columns = "skeleton long, depth long, parent_conv_id long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    top = spark.createDataFrame(_finish(skeleton, built.where("skeleton IS NOT NULL")), columns)
    names = top.select(F.col("skeleton").alias("_node"), F.col("conv_id").alias("_name"))
    finished = built.where("skeleton IS NULL").join(names, F.col("above") == F.col("_node"), "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_name"))
    ends = built.where(F.size("ends") > 0).join(names, F.col("skeleton") == F.col("_node"), "left")
    return Trie(
        finished.select(*_TRIE_COLUMNS).unionByName(top.select(*_TRIE_COLUMNS)),
        ends.select(F.when(F.col("skeleton").isNull(), F.col("conv_id")).otherwise(F.col("_name")).alias("conv_id"), "depth", "ends"),
    )
