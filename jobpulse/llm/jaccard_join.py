"""Groups of documents whose word shingles overlap: an exact Jaccard join.

Two sets can only be similar if they share many elements, so some signature
made from shared elements must agree.  What signature is cheap depends on the
size of a set:

* Light (small) sets enumerate subsets.  Sets of sizes n and m that are
  similar share at least c(n, m) elements, so they share a subset of that
  size; every such subset is one key.
* Heavy (large) sets would have far too many subsets.  They stand in inverted
  lists, which are scanned for sets that stand in the same one.  Of sets that
  share all but a few elements, the first few in an order that holds for all
  sets must include a shared one, so only these are listed, rare ones first.
* The largest sets are cut by hash into blocks, of which similar sets share all
  but a few too, and stand in the lists of blocks.  (Lists of single elements
  would hold every text that shares a common phrase.)

The boundary between the two is the size from which the subsets of a set
outnumber its blocks by more than the price of scanning a list.

Copies with the same set are one entry.  Within a list the sets are first
compared with the list's least set only.  Sets that turn out connected need no
further comparison; the rest of a list is compared across the components found,
where a parity bitmap bounds the difference before any set is fetched, and two
sets that share many lists are compared in the first of them.  So a
group of n near copies costs about n comparisons, and no link between
components is missed.

Elements and sets are known by 64-bit hashes: equal ones always agree, and two
different texts are mistaken for one with a chance of about n**2 / 2**65 for n
documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.llm.components import connected_components
from jobpulse.llm.words import mix, shingles, utf8_texts, word_hashes
from jobpulse.sources.tables import materialize, run_dir

# Scanning one inverted list costs about as much as this many subset keys.
LIST_PRICE = 4
# Sets from about this size on are listed by blocks, smaller ones by elements.
BLOCKS_FROM = 64
# Each size class of heavy sets is so many times as wide as it is high.
CLASS_WIDTH = 1.5
# So many times as many blocks as are listed: the least telling ones are left out.
SPARE = 1.3
# A shingle is common if this share of a chunk of documents, and of all, has it.
COMMON = 0.002
CHUNK_ROWS = 2000
# Bitmaps of so many times 64 bits tell sets of up to about a thousand elements apart.
# Edited copies of one text share many lists; shorter bitmaps would let most pairs of them pass.
PARITY_WORDS = 16
# So many of a set's lists are known to each of its rows when lists are compared.
FIRST_LISTS = 16
# Size of the bitmap that tells which texts are read again, whatever the input.
# With far more candidates than bits it lets every text through.
FILTER_BITS = 1 << 27


class Plan:
    """Which keys a set of a given size emits, for similarity num / den."""

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den
        self.light = 0
        while self._subsets(self.light + 1) <= LIST_PRICE * self.blocks(*self.size_class(self.light + 1)):
            self.light += 1

    def shared(self, n: int, m: int) -> int:
        """Elements that similar sets of these sizes share at least."""
        return -(-self.num * (n + m) // (self.num + self.den))

    def partners(self, n: int) -> tuple[int, int]:
        return -(-self.num * n // self.den), self.den * n // self.num

    def subset_sizes(self, n: int, upto: int) -> list[int]:
        low, high = self.partners(n)
        return sorted({c for m in range(low, min(high, upto) + 1) if (c := self.shared(n, m)) <= min(n, m)})

    def _subsets(self, n: int) -> int:
        return sum(comb(n, c) for c in self.subset_sizes(n, self.den * n))

    def size_class(self, n: int) -> tuple[int, int]:
        low = 1
        while True:
            high = int(low * CLASS_WIDTH) + 1
            if n < high:
                return low, high
            low = high

    def blocks(self, low: int, high: int) -> int:
        """Blocks to list in the class of sizes low to high - 1, whose members
        also meet larger partners: one more than similar sets can differ in."""
        both = high - 1 + self.den * (high - 1) // self.num
        return (self.den - self.num) * both // (self.num + self.den) + 1

    def differ(self, n: int, m: int) -> int:
        """Elements in which similar sets of these sizes differ at most."""
        return (self.den - self.num) * (n + m) // (self.num + self.den)

    @lru_cache(maxsize=4096)
    def classes(self, n: int) -> list[tuple[int, int, int]]:
        """(low size, blocks, blocks to list) of each class in which a set of n
        meets others: smaller ones in theirs, larger ones in its own."""
        least, most = self.partners(n)
        if most <= self.light:
            return []
        found = []
        for low, high in sorted({self.size_class(least), self.size_class(n)}):
            found.append((low, int(SPARE * self.blocks(low, high)), self.differ(n, most if n < high else high - 1) + 1))
        return found

    def keys(self, elements: np.ndarray, common: np.ndarray) -> np.ndarray:
        """The keys of a set.  Of their elements, or of a class's blocks, similar
        sets disagree in fewer than each of them lists; so if they list them from
        the front of one order that holds for all sets, they list one in common.
        Elements that are not ``common``, and blocks with most of these, stand in
        front."""
        n, found = len(elements), []
        if not n:
            return elements
        spread = mix(elements + np.uint64(0x632BE59BD9B4E019))
        if n <= self.light:
            whole = spread.sum(dtype=np.uint64)
            for c in self.subset_sizes(n, self.light):
                left_out = np.array(list(combinations(range(n), n - c)), np.intp).reshape(comb(n, c), n - c)
                found.append(mix(whole - spread[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(c)))
        telling = np.ones(n, np.int64)
        if len(common):
            telling -= common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] == elements
        for low, blocks, listed in self.classes(n):
            if low < BLOCKS_FROM:
                names = mix(spread + mix(np.full(n, low, np.uint64)))
                order = np.lexsort((names, -telling))
                found.append(names[order[: n - self.partners(n)[0] + 1]])
                continue
            block = ((elements >> np.uint64(32)) % np.uint64(blocks)).astype(np.intp)
            sums = np.zeros(blocks, np.uint64)
            np.add.at(sums, block, spread)
            place = (np.uint64(low) << np.uint64(32)) + np.arange(1, blocks + 1, dtype=np.uint64)
            names = mix(sums + mix(place))
            order = np.lexsort((names, -np.bincount(block, telling, blocks)))
            found.append(names[order[:listed]])
        return np.unique(np.concatenate(found))


def set_name(elements: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(elements).sum(dtype=np.uint64) ^ np.uint64(len(elements)))


def _parity(elements: np.ndarray) -> np.ndarray:
    """A bitmap in which every element flips one bit: two sets differ in at
    least as many elements as their bitmaps differ in bits."""
    odd = np.bincount((elements & np.uint64(64 * PARITY_WORDS - 1)).astype(np.intp), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def outline(elements: np.ndarray) -> np.ndarray:
    """A parity bitmap of one to two bits per element.  Halves of it laid over
    each other are the next smaller one."""
    bits = 1 << max(6, len(elements).bit_length())
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.intp), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def outline_difference(x: np.ndarray, y: np.ndarray) -> int:
    """Elements in which two sets differ at least, by their outlines."""
    if len(x) > len(y):
        x, y = y, x
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _long_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _shared_shingles(width: int):
    """Shingles that many documents of a chunk have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                every = np.concatenate([shingles(word_hashes(text), width) for text in utf8_texts(part.column("text"))])
                found, n = np.unique(every, return_counts=True)
                often = n >= max(3, COMMON * part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    return run


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Shingles that at least about ``COMMON`` of all texts have.  Sets hold
    few of them, so there are at most their mean size divided by COMMON."""
    total = texts.count()
    counted = texts.mapInArrow(_shared_shingles(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= max(3, COMMON * total)).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _sketches(width: int, num: int, den: int, common):
    plan = Plan(num, den)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingles(word_hashes(text), width) for text in utf8_texts(part.column("text"))]
                ids = [set_name(s) for s in sets]
                bits = np.array([_parity(s) for s in sets], np.int64).reshape(len(sets), PARITY_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(ids, np.uint64).view(np.int64)),
                        *[pa.array(bits[:, k]) for k in range(PARITY_WORDS)],
                        _long_lists([plan.keys(s, common.value) for s in sets]),
                        pa.array([outline(s).tobytes() for s in sets], pa.binary()),
                    ],
                    ["doc_id", "row_key", "n_shingles", "set_id", *[f"p{k}" for k in range(PARITY_WORDS)], "keys", "outline"],
                )

    return run


def _elements(width: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = wanted.value, set()
        for batch in batches:
            bits = batch.column("row_key").to_numpy().view(np.uint64) % np.uint64(len(marks) * 8)
            hit = marks[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
            part = batch.filter(pa.array(hit.astype(bool)))
            for start in range(0, part.num_rows, 1000):
                ids, sets = [], []
                for text in utf8_texts(part.slice(start, 1000).column("text")):
                    elements = shingles(word_hashes(text), width)
                    if (name := set_name(elements)) not in seen:
                        seen.add(name)
                        ids.append(name)
                        sets.append(elements.tobytes())
                columns = [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "elements"])

    return run


def _marks(row_keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bit of each key is set."""
    # FILTER_BITS is a power of two: the low bits are the remainder, also of negative keys.
    bit = (F.col("row_key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit")
    packed = row_keys.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in packed.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        marks[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _alike(num: int, den: int):
    """Pairs whose outlines allow similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, both in zip(batch.column("x"), batch.column("y"), batch.column("both").to_pylist()):
                x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
                keep.append((num + den) * outline_difference(x, y) <= (den - num) * both)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar(num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(den * shared >= num * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _near(num: int, den: int, words: int) -> Column:
    """Whether sizes and bitmaps of ``words`` words of rows ``l`` and ``r`` allow similarity."""
    n, m = F.col("l.n_shingles"), F.col("r.n_shingles")
    flips = sum((F.bit_count(F.col(f"l.p{k}").bitwiseXOR(F.col(f"r.p{k}"))) for k in range(words)), F.lit(0))
    return (den * F.least(n, m) >= num * F.greatest(n, m)) & ((num + den) * flips <= (den - num) * (n + m))


def _both() -> Column:
    return (F.col("l.n_shingles") + F.col("r.n_shingles")).alias("both")


def open_lists(placed: DataFrame, info: DataFrame) -> DataFrame:
    """Members of the lists that span several components, with what ``info``
    holds on them.  Of lists with the same members one is kept.  ``main`` is the
    component of a list's hub, ``first_lists`` the set's least keys."""
    spanning = (
        placed.groupBy(F.col("key").alias("list"))
        .agg(
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.max(F.expr("if(set_id = hub, root, null)")).alias("main"),
            F.bit_xor("set_id").alias("members"),
            F.bit_xor(F.xxhash64("set_id")).alias("members_again"),
        )
        .where("low <> high")
        .groupBy("members", "members_again")
        .agg(F.min("list").alias("list"), F.max("main").alias("main"))
    )
    kept = placed.join(spanning.select("list", "main"), F.col("key") == F.col("list"))
    by_set = kept.groupBy("set_id", "root").agg(F.sort_array(F.collect_list(F.struct("key", "main"))).alias("lists"))
    known = [c for c in info.columns if c != "set_id"]
    return by_set.join(info, "set_id").select(
        "set_id", "root", *known, F.slice("lists.key", 1, FIRST_LISTS).alias("first_lists"), F.inline("lists")
    )


def pairs_across(rest: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of ``open_lists`` that may be similar and lie in different components.

    Sets that share much stand in many lists together.  Their pair is left to the
    least of these as far as ``first_lists`` tell, so few pairs come twice."""
    words = sum(f"p{k}" in rest.columns for k in range(PARITY_WORDS))
    met_before = F.array_min(F.array_intersect("l.first_lists", "r.first_lists")) < F.col("key")
    return (
        rest.where("root <> main").alias("l")
        .join(rest.alias("r"), "key")
        .where("l.root <> r.root AND (r.root = r.main OR l.set_id < r.set_id)")
        .where(_near(num, den, words))
        .where(~F.coalesce(met_before, F.lit(False)))
        .select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"), _both())
    )


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    similarity: tuple[int, int] = (4, 5),
) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct ``width``-word
    shingles, A-Z as a-z), component_id, the least id among the documents
    reachable over links of at least ``similarity`` (a fraction), whether the
    document is the one ``chosen`` for its group, and ``row_key``, the
    hash of its id and text.

    A text of fewer words than ``width`` is one shingle.  NULL and blank texts
    have none and stay alone.  Repeated rows are copies of each other; a NULL
    id never names a group unless all its ids are NULL.  Other columns are
    ignored.  An empty table gives no rows."""
    num, den = similarity
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard_join")
    named = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    meta = ["n_shingles", *[f"p{k}" for k in range(PARITY_WORDS)]]
    schema = StructType([named.schema["doc_id"]]).simpleString()[7:-1]
    longs = ", ".join(f"{c} long" for c in ["row_key", "n_shingles", "set_id", *meta[1:]])
    common = spark.sparkContext.broadcast(common_shingles(named.select("text"), width))
    columns = f"{schema.replace(':', ' ')}, {longs}, keys array<long>, outline binary"
    sketched = named.mapInArrow(_sketches(width, num, den, common), columns)
    sketched = materialize(sketched, f"{folder}/sketches")

    # Copies count once from here on.  Most keys stand in one set only: in order of
    # key and set, these are the ones without a neighbour, so keys move only once.
    keys = sketched.where("n_shingles > 0").select("set_id", "keys").dropDuplicates(["set_id"])
    in_list = Window.partitionBy("key").orderBy("set_id")
    placed = keys.select("set_id", F.explode("keys").alias("key"))
    placed = placed.select("key", F.first("set_id").over(in_list).alias("hub"), "set_id", F.lead("set_id").over(in_list).alias("next"))
    members = placed.where("next IS NOT NULL OR set_id <> hub").drop("next")
    members = materialize(members, f"{folder}/lists")

    wanted = members.select("set_id").distinct()
    sets = sketched.join(wanted, "set_id", "left_semi").groupBy("set_id")
    sets = sets.agg(F.min("row_key").alias("row_key"), *[F.first(c).alias(c) for c in [*meta, "outline"]])
    sets = materialize(sets, f"{folder}/sets")

    def with_both(pairs: DataFrame, held: DataFrame, what: str) -> DataFrame:
        pairs = pairs.join(held.select(F.col("set_id").alias("b"), F.col(what).alias("y")), "b")
        return pairs.join(held.select(F.col("set_id").alias("a"), F.col(what).alias("x")), "a")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar: by their outlines first, then exactly."""
        near = with_both(pairs, sets, "outline").select("a", "b", "x", "y", "both").mapInArrow(_alike(num, den), "a long, b long")
        near = materialize(near, f"{folder}/{name}-near")
        # Only their texts, marked in a bitmap, are read into sets again; texts are never shuffled.
        ends = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        marks = spark.sparkContext.broadcast(_marks(sets.join(ends, "set_id", "left_semi")))
        elements = named.select("row_key", "text").mapInArrow(_elements(width, marks), "set_id long, elements binary")
        elements = materialize(elements, f"{folder}/{name}-elements")
        exact = with_both(near, elements, "elements").select("a", "b", "x", "y").mapInArrow(_similar(num, den), "a long, b long")
        return materialize(exact, f"{folder}/{name}")

    info = sets.select("set_id", *meta)
    stars = members.where("hub <> set_id").select("hub", "set_id").distinct()
    stars = (
        stars.join(info.alias("r"), "set_id")
        .join(info.withColumnRenamed("set_id", "hub").alias("l"), "hub")
        .where(_near(num, den, PARITY_WORDS))
        .select(F.col("hub").alias("a"), F.col("set_id").alias("b"), _both())
    )
    found = links(stars, "star-links")
    roots = connected_components(found, f"{folder}/first")

    # Lists that still span several components: compare across them.
    placed = members.join(roots, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("key", "hub", "set_id", F.coalesce("root", "set_id").alias("root"))
    rest = materialize(open_lists(placed, info), f"{folder}/open-lists")
    across = pairs_across(rest, num, den).distinct()
    more = links(across, "cross-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more), f"{folder}/second")

    whole = sketched.select("doc_id", "row_key", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left")
    whole = whole.select("doc_id", "row_key", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    least = whole.where("n_shingles > 0").groupBy(F.col("root").alias("group")).agg(first.alias("first"))
    grouped = whole.join(least, (F.col("root") == F.col("group")) & (F.col("n_shingles") > 0), "left")
    alone = F.col("first").isNull()
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | chosen).alias("chosen"),
        "row_key",
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with the one document of each group that names it.  Of rows
    equal in id and text one stays; blank texts stay."""
    groups = similar_groups(docs, id_col, text_col, **settings)
    chosen = groups.where("chosen").select(F.col("row_key").alias("_of")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_col, text_col).alias("_key"))
    return keyed.join(chosen, F.col("_key") == F.col("_of"), "left_semi").dropDuplicates(["_key"]).select("row.*")
