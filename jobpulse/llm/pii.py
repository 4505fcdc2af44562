"""Personal data: fixed forms, and identifiers known by their context.

Email addresses, IP addresses, card and phone numbers in their usual forms are
found by pattern.  They then serve as seeds of a bootstrapped extraction: the
words beside them become lexical patterns, and the graph of patterns and
instances is scored in turns.  A pattern is as good as the share of its word's
occurrences in the whole corpus that stand beside a trusted instance; an
instance is as good as the patterns it occurs in.  Loosely formed identifiers
(a number without its plus sign, an address with odd characters) that enough
good patterns point at are reported too.  Punctuation is no part of a word, both
beside identifiers and where the corpus is counted.

Texts are read once.  The graph holds only identifiers and the words beside
them; it is scored by joins and aggregates over pre-counted pairs."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.llm.words import located_words, utf8_texts
from jobpulse.sources.tables import materialize, run_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Distinct trusted identifiers a pattern needs, and the score that counts as high.
SUPPORT = 5
HIGH = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Tried only where a word begins, or long texts without spaces would take forever.
_LOOSE = re.compile(r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]+|(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
# Four numbers with other marks than single dots between them, or groups with colons.
_LOOSE_IP = re.compile(
    r"(?<![0-9])[0-9]{1,3}(?:(?: ?[.,] ?|\[\.\]|\(\.\)|-)[0-9]{1,3}){3}(?![0-9])"
    r"|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])"
)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield 0, start, last
        at = text.find("@", max(at + 1, last))


def _byte(digits: str) -> bool:
    """Whether a run of digits, however long, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def fixed_forms(text: str) -> list[Span]:
    """Identifiers in their usual form, by kind and place: of each kind the
    leftmost that do not overlap."""
    found = list(_emails(text))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_byte(part) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _ip(text: str) -> bool:
    """Whether a match of ``_LOOSE_IP`` can be an address."""
    if ":" not in text:
        return all(_byte(part) for part in re.findall("[0-9]+", text))
    try:
        return int(IPv6Address(text)) > 0
    except ValueError:
        return False


def loose_forms(text: str, known: list[Span]) -> list[Span]:
    """Strings that could be identifiers, apart from those already known."""
    found = []
    for form in (_LOOSE, _LOOSE_IP):
        taken, covered = deque(sorted((s, e) for _, s, e in known)), 0
        for m in form.finditer(text):
            while taken and taken[0][0] < m.end():
                covered = max(covered, taken.popleft()[1])
            if m.start() < covered:
                continue
            if form is _LOOSE_IP:
                kinds = [1] * _ip(m[0])
            else:
                digits = sum("0" <= c <= "9" for c in m[0])
                kinds = [0] if "@" in m[0] else [3] * (7 <= digits <= 15) + [2] * (13 <= digits <= 19)
            found += [(kind, *m.span()) for kind in kinds]
    return found


def _beside(raw: memoryview, located: tuple[np.ndarray, np.ndarray, np.ndarray], spans: list[Span]) -> Iterator[tuple[int | None, int | None]]:
    """The hashes of the last whole word before and the first after each span."""
    hashes, starts, ends = located
    data = np.frombuffer(raw, np.uint8)
    # The byte at which each character begins.
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    edges = places[np.array([s[1:] for s in spans])]
    before = np.searchsorted(ends, edges[:, 0], "right") - 1
    after = np.searchsorted(starts, edges[:, 1])
    words = hashes.view(np.int64)
    for i, k in zip(before.tolist(), after.tolist()):
        yield (int(words[i]) if i >= 0 else None), (int(words[k]) if k < len(words) else None)


_SPAN = "struct<kind:int, begin:long, end:long>"
_MENTION = "struct<kind:int, begin:long, end:long, seed:boolean, value:string, before:long, after:long>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("begin", pa.int64()), ("end", pa.int64())]))
    mention = pa.list_(
        pa.struct(
            [("kind", pa.int32()), ("begin", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_())]
            + [("value", pa.string()), ("before", pa.int64()), ("after", pa.int64())]
        )
    )
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part, spans, mentions, words = batch.slice(first, 1000), [], [], []
            for text, raw in zip(part.column("text").to_pylist(), utf8_texts(part.column("text"))):
                text = text or ""
                base = fixed_forms(text)
                spans.append([dict(zip(("kind", "begin", "end"), s)) for s in base])
                located, own = located_words(raw, True, _IS_WORD), []
                if found := base + loose_forms(text, base):
                    for i, ((kind, start, end), (before, after)) in enumerate(zip(found, _beside(raw, located, found))):
                        row = {"kind": kind, "begin": start, "end": end, "seed": i < len(base), "value": text[start:end]}
                        own.append(row | {"before": before, "after": after})
                mentions.append(own)
                words.append(located[0])
            counted, n = np.unique(np.concatenate(words).view(np.int64), return_counts=True)
            lists = [pa.array([x] + [[]] * (part.num_rows - 1), pa.list_(pa.int64())) for x in (counted, n)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(spans, span), pa.array(mentions, mention), *lists],
                ["doc_id", "text_key", "spans", "mentions", "words", "counts"],
            )


def _trusted(mentions: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """(kind, value) of the loosely formed identifiers found by context."""
    sides = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")), F.struct(F.lit("after").alias("side"), F.col("after").alias("word"))))
    pairs = mentions.select("kind", "value", "seed", sides.alias("p")).where("p.word IS NOT NULL")
    pairs = pairs.groupBy("kind", "value", "seed", "p.side", "p.word").agg(F.count(F.lit(1)).alias("n"))
    # Only patterns that have seeds enough to ever score high take part.
    patterns = pairs.where("seed").groupBy("kind", "side", "word").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= SUPPORT)
    patterns = patterns.join(words, "word").drop("seeds")
    graph = materialize(pairs.join(patterns, ["kind", "side", "word"]), f"{folder}/graph")
    trust = graph.where("seed").select("kind", "value", F.lit(1.0).alias("trust")).distinct()
    for turn in range(ROUNDS):
        scores = graph.join(trust, ["kind", "value"]).groupBy("kind", "side", "word")
        scores = scores.agg((F.sum(F.col("n") * F.col("trust")) / F.max("total")).alias("score"))
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("score"), F.lit(0.999)))))
        trust = graph.join(scores, ["kind", "side", "word"]).groupBy("kind", "value")
        trust = trust.agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("trust"), F.max("seed").alias("seed"))
        trust = materialize(trust, f"{folder}/trust-{turn}")
    return trust.where(~F.col("seed") & (F.col("trust") >= HIGH)).select("kind", "value")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key (xxhash64 of the text), ``spans``
    (kind, begin, end) of the usual forms and ``more`` of those found by
    context, both by kind in the order of ``KINDS`` and place, in characters,
    end exclusive.

    NULL and empty texts have none.  Repeated rows are reported each for
    itself; other columns are ignored.  An empty table gives no rows."""
    folder = run_dir(docs.sparkSession, "pii")
    named = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    schema = StructType([named.schema["doc_id"]]).simpleString()[7:-1].replace(":", " ", 1)
    read = named.mapInArrow(
        _read, f"{schema}, text_key long, spans array<{_SPAN}>, mentions array<{_MENTION}>, words array<long>, counts array<long>"
    )
    read = materialize(read, f"{folder}/read")
    mentions = read.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    words = read.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(F.col("w.words").alias("word"))
    trusted = _trusted(mentions, words.agg(F.sum("w.counts").alias("total")), folder)
    added = mentions.where("NOT seed").join(trusted, ["kind", "value"])
    added = added.select(F.col("text_key").alias("of"), F.struct("kind", "begin", "end").alias("s")).distinct()
    added = added.groupBy("of").agg(F.sort_array(F.collect_list("s")).alias("more"))
    joined = read.select("doc_id", "text_key", "spans").join(added, F.col("text_key") == F.col("of"), "left")
    return joined.select("doc_id", "text_key", "spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")).alias("more"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:begin:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each identifier in its text replaced by its kind, as in
    ``[email]``.  Of overlapping ones the first, or the longer, is named."""
    found = personal_data(docs, id_col, text_col).select("text_key", F.concat("spans", "more").alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["text_key"])
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    order = F.sort_array(F.transform("_spans", lambda s: F.struct(s["begin"].alias("b"), (-s["end"]).alias("e"), s["kind"].alias("k"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto"))
    text = F.col("_text")

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, (a["upto"] + 1).cast("int"), F.greatest(s["b"] - a["upto"], F.lit(0)).cast("int"))
        return F.when(
            s["b"] >= a["upto"], F.struct(F.concat(a["out"], between, F.get(names, s["k"])).alias("out"), (-s["e"]).alias("upto"))
        ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["upto"], -s["e"]).alias("upto")))

    masked = F.aggregate(order, start, step, lambda a: F.concat(a["out"], F.substring(text, (a["upto"] + 1).cast("int"), F.length(text))))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_key"))
    joined = keyed.join(found.withColumnsRenamed({"text_key": "_of", "spans": "_spans"}), F.col("_key") == F.col("_of"), "left")
    whole = F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(masked)
    return joined.select(*[whole.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
