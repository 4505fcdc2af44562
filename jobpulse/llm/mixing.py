"""Mix sources to target weights by systematic sampling.

Every source gets a target size: its weight's share of the whole, but at most
``max_repeats`` times what it holds, the excess going to the others by weight.
Within a source each document is expected ``target / size`` times.  Documents
stand in one fixed order; their expected copies are summed along it, one
random offset is added, and a document is taken once for every whole number
the running sum crosses.  So a document is taken either the whole part of its
expectation or one time more, and similar documents stand next to each other,
which keeps the taken size near the target.

The running sum never runs through one task: documents fall into blocks, the
small table of block totals is summed along the source, and within a block
only its own documents are summed.  All sums are exact decimals, so reruns
agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.words import words
from jobpulse.sources.tables import materialize, run_dir

# Documents of like size in one block, about.
BLOCK_ROWS = 50_000
_EXACT = "decimal(38,12)"


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``weight`` 1, 2, ... ``cycle``, repeating, over the sources in the order
    of their names, NULL last.  One row per source passes here."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``target`` of each source from its ``source_size`` and ``weight``.

    Sources whose cap is small for their weight fill first.  With the first k
    of them full, the others share the rest at some level per unit of weight;
    that level rises with k while a cap lies below it and falls afterwards,
    so its maximum is the one at which nothing is above its cap.  Runs over
    one row per source."""
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = sources.withColumn("cap", cap).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / F.sum("weight").over(onward),
    )
    level = F.max("level").over(everything)
    return filled.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * level)).drop("cap", "level")


def _fraction(*columns: Column) -> Column:
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)).cast("decimal(13,12)")


def systematic_copies(sized: DataFrame, sources: DataFrame, seed: int = 17) -> DataFrame:
    """``sized`` (source, size, tie and any other columns) with the ``copies``
    to take of each row, its source's columns added."""
    # Within an eighth of an octave sizes are alike; large groups are cut further.
    band = F.floor(8 * F.log2(F.col("size") + F.lit(1.0)))
    counts = sized.groupBy("source", band.alias("band")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("parts", F.ceil(F.col("_rows") / BLOCK_ROWS)).drop("_rows")
    rated = sources.withColumn(
        "_expected",
        F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0)).cast("decimal(20,12)"),
    )
    plan = counts.join(rated, counts["source"].eqNullSafe(rated["source"]))
    plan = plan.drop(rated["source"]).withColumnsRenamed({"source": "_source", "band": "_band"})
    placed = sized.withColumn("_b", band).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & F.col("_b").eqNullSafe(F.col("_band"))
    )
    placed = placed.withColumn("_part", F.pmod(F.col("tie"), F.col("parts")))
    block = ["_source", "_band", "_part"]
    totals = placed.groupBy(*block).agg(F.sum("_expected").cast(_EXACT).alias("_total"))
    along = Window.partitionBy("_source").orderBy("_band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_total").over(along), F.lit(0)).cast(_EXACT)).drop("_total")
    starts = starts.withColumnsRenamed({c: f"{c}2" for c in block})
    within = Window.partitionBy(*block).orderBy("size", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("_sum", F.sum("_expected").over(within).cast(_EXACT)).join(
        starts,
        F.col("_source").eqNullSafe(F.col("_source2"))
        & F.col("_band").eqNullSafe(F.col("_band2"))
        & F.col("_part").eqNullSafe(F.col("_part2")),
    )
    upto = F.col("_start") + F.col("_sum") + _fraction(F.lit(seed), F.coalesce(F.col("_source"), F.lit("\0")))
    copies = F.floor(upto) - F.floor(upto - F.col("_expected"))
    return summed.withColumn("copies", copies.cast("long")).drop(
        *block, *[f"{c}2" for c in block], "_b", "_start", "_sum", "_expected", "parts"
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size,
    target, copies and taken (size times copies).

    NULL and empty texts have size 0.  Rows with equal ids count each for
    itself; of rows equal in id and text any may be the one taken once more.
    A NULL source is a source.  An empty table gives no rows."""
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.size(words(text_col)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("tie"),
    )
    folder = run_dir(docs.sparkSession, "mixing")
    sized = materialize(sized, f"{folder}/sizes")
    sources = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = materialize(source_targets(sources, max_repeats), f"{folder}/sources")
    return systematic_copies(sized, sources, seed).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, a document taken n times standing n times."""
    taken = mix_sources(docs, **settings).where(F.col("copies") > 0)
    same = F.xxhash64(settings.get("id_col", "doc_id"), settings.get("text_col", "text"))
    mark = F.xxhash64(same, settings.get("source_col", "source")).alias("mark")
    # Rows equal in id, text and source share one mark; their copies are added and the row kept once.
    totals = taken.groupBy(F.xxhash64("tie", "source").alias("of")).agg(F.sum("copies").alias("copies"))
    tagged = docs.select(F.struct(*docs.columns).alias("row"), mark).dropDuplicates(["mark"]).join(totals, F.col("mark") == F.col("of"))
    return tagged.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
