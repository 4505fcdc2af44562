"""Quality rules whose thresholds follow the data.

Each text gets a few measures (share of symbols, mean word length, repeated
lines, repeated passages).  Instead of fixed cutoffs, a document is held
against the usual range of its own language and source: per (language,
source) a KLL quantile sketch of every measure is kept, sketches merge into
those of the language and of the whole corpus, and a document fails when a
measure lies far outside the middle half of its group.

Only built-in functions run here.  The measures are stored once, so that the
texts are read a single time; sketches have a fixed size whatever a group
holds, and their partial results merge before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.words import words
from jobpulse.sources.tables import materialize, run_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Least width of a group's usual range, so that a group of near-constant
# values does not turn away ordinary variation, and whether low values count.
MEASURES = {
    "symbol_ratio": (0.01, False),
    "dup_line_ratio": (0.05, False),
    "repeat_ratio": (0.02, False),
    "mean_word_chars": (0.75, True),
}


def _repeated_words(placed: Column) -> Column:
    """Words covered by windows that occur twice or more.  ``placed`` has the
    windows as (hash, position), sorted."""

    def same(i: Column, k: int) -> Column:
        return F.get(placed, i + k)["h"] == F.get(placed, i)["h"]

    at = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.size(placed) - 1),
            lambda i: F.when(F.coalesce(same(i, 1), F.lit(False)) | ((i > 0) & same(i, -1)), F.get(placed, i)["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    return F.aggregate(
        F.sort_array(at),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts the rules need."""
    kept = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    counted = docs.select(
        *kept,
        words(text).alias("_words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    counted = counted.select(
        *kept,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
                lambda i: F.xxhash64(*[F.get("_words", i + (k - 1)) for k in range(WINDOW)]),
            ),
        ).alias("_windows"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    others = [c for c in counted.columns if c != "_windows"]
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return counted.select(*others, F.when(repeats, placed).alias("_placed")).select(
        *others, F.coalesce(_repeated_words(F.col("_placed")), F.lit(0)).cast("long").alias("n_repeat_words")
    )


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _ratios(df: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return df.withColumns(
        {
            "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_ratio": F.col("n_repeat_words") / n,
            "mean_word_chars": F.col("word_chars") / n,
        }
    )


def _fences(sketches: DataFrame, reach: float, suffix: str) -> DataFrame:
    """Lowest and highest usual value of each measure, from its quartiles."""
    out = sketches
    for name, (least, low_counts) in MEASURES.items():
        lower, upper = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest(upper - lower, F.lit(least))
        out = out.withColumn(f"{name}_high{suffix}", upper + reach * width)
        if low_counts:
            out = out.withColumn(f"{name}_low{suffix}", lower - reach * width)
    return out.withColumnRenamed("n", f"n{suffix}").drop(*MEASURES)


def judge(
    measures: DataFrame,
    groups: tuple[str, str] = ("lang", "source"),
    reach: float = 4.0,
    least_group: int = 200,
) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``.

    Quartiles come from the documents that pass the base rules.  A group of
    fewer than ``least_group`` of them uses its language's thresholds, and a
    language of fewer the corpus's."""
    measured = _ratios(measures).withColumn("base_failed", base_failed())
    lang, source = groups
    fine = (
        measured.where(~F.col("base_failed"))
        .groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in MEASURES])
    )
    fine = materialize(fine, f"{run_dir(measures.sparkSession, 'quality')}/sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in MEASURES]]
    by_source = _fences(fine, reach, "_s")
    by_lang = _fences(fine.groupBy(F.col("_lang").alias("_l")).agg(*merged), reach, "_l")
    overall = _fences(fine.agg(*merged), reach, "_a")
    limits = (
        by_source.join(by_lang, F.col("_lang").eqNullSafe(F.col("_l")), "left").join(F.broadcast(overall), F.lit(True), "left")
    )

    def limit(name: str) -> Column:
        return (
            F.when(F.col("n_s") >= least_group, F.col(f"{name}_s"))
            .when(F.col("n_l") >= least_group, F.col(f"{name}_l"))
            .otherwise(F.col(f"{name}_a"))
            .alias(name)
        )

    bounds = [f"{m}_high" for m in MEASURES] + [f"{m}_low" for m, (_, low) in MEASURES.items() if low]
    limits = limits.select("_lang", "_source", *[limit(b) for b in bounds])
    joined = measured.join(
        limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left"
    )
    usual = reduce(
        lambda a, b: a & b,
        [F.col(m) <= F.col(f"{m}_high") for m in MEASURES]
        + [F.col(m) >= F.col(f"{m}_low") for m, (_, low) in MEASURES.items() if low],
    )
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).drop("_lang", "_source")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per document: its counts, measures, the limits of its group,
    ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail the base rules.  A NULL
    language or source is a group of its own.  Repeated rows are judged each
    for itself, and other columns of ``docs`` are ignored.  An empty table
    gives no rows."""
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    measures = materialize(text_measures(named), f"{run_dir(docs.sparkSession, 'quality')}/measures")
    return judge(measures)
