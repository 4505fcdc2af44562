"""The text operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import jaccard_join, language, licenses, mixing, neighbours, packing, pii, prefix_trie, quality, repeats, rule_classifier, suffix_tree, warc
from jobpulse.sources.tables import read_table, run_dir


def _held_out(folds: int, fold: int = 2) -> Column:
    """A fixed share of the documents, by id, is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and the thresholds of their group."""
    verdicts = quality.quality_verdicts(read_table(spark, tables_dir, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken when sources are mixed by weight."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their 3-word shingles."""
    documents = read_table(spark, tables_dir, "documents")
    groups = jaccard_join.similar_groups(documents, width=3, similarity=(9, 10))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    predicted = language.identify_languages(read_table(spark, tables_dir, "documents"), ~_held_out(4))
    return predicted.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, payloads that repeat only once, and read them back."""
    folder = run_dir(spark, "archives")
    warc.write_archives(warc.page_records(read_table(spark, tables_dir, "pages")), f"{folder}/warc")
    records = warc.read_archives(spark, f"{folder}/warc", f"{folder}/read")

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, 10) AS BIGINT)")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under models learned from six sevenths."""
    scored = suffix_tree.score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(7))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in pii.KINDS],
        F.sha2(pii.span_list(F.col("spans")), 256).alias("base_sha256"),
        pii.span_list(F.concat("spans", "more")).alias("spans"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be marked as good, learned from four
    fifths of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    scored = rule_classifier.score_quality(read_table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", predicted)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, and digests of all its runs and
    of its text without their repeats."""
    found = repeats.repeated_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.withColumn("_longest", longest)
    length, start, period = F.col("_longest.length"), -F.col("_longest.col2"), -F.col("_longest.col3")

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))

    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 over all lists of a node, which follow each other."""
    node, digest, found = None, hashlib.sha256(), []
    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends")]):
            text = ",".join(str(i) for i in ids if i is not None).encode()
            if key == node:
                digest.update(b"," + text if text else b"")
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
    if node:
        found.append((*node, digest.hexdigest()))
    yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, row)) for row in found], _DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """All ways in which conversations begin, with what each saves when shared
    turns are kept once, and a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(conversations)
    # A digest runs over ids in order, so one task reads a node's lists, a list at a time.
    ordered = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0].asc_nulls_last())
    digests = ordered.mapInArrow(_digest_lists, "conv_id long, depth long, ends_sha256 string")
    nodes = trie.nodes.join(digests, ["conv_id", "depth"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
