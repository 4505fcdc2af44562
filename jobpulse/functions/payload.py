"""Encoding and decoding of event messages (UTF-8 JSON, one object per message).

Decoding checks each message against the fixed eight-field event schema:

* create_time, bid, custom_track, ts are strings; a JSON number there is
  kept as its literal text;
* campaign_id and group_id are 32-bit integers, job_id and publisher_id
  64-bit integers;
* unknown fields are ignored, absent fields and JSON null give NULL.

The text is parsed once, as a VARIANT, which records each field's JSON type
(string, integer, decimal, boolean, object ...), so a boolean or an object
in a text field is caught instead of being turned into text.  Values and
type checks are read from that one parse, inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.schemas import EVENT_COLUMNS

STRING_FIELDS = ["create_time", "bid", "custom_track", "ts"]
INT32_FIELDS = ["campaign_id", "group_id"]
INT64_FIELDS = ["job_id", "publisher_id"]

# JSON value types (as VARIANT reports them) accepted in each kind of field.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _type_ok(t: Column, name: str, v: Column) -> Column:
    """Whether a field's JSON type ``t`` ('VOID' for null, NULL when absent)
    is acceptable for field ``name``."""
    absent_or_null = t.isNull() | (t == F.lit("VOID"))
    if name in STRING_FIELDS:
        ok = (t == F.lit("STRING")) | t.rlike(_NUMBER_TYPES)
    elif name in INT32_FIELDS:
        ok = t.isin(_INTEGER_TYPES) & F.try_variant_get(v, f"$.{name}", "int").isNotNull()
    else:
        ok = t.isin(_INTEGER_TYPES)
    return absent_or_null | ok


# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _quoted_numbers(text: Column) -> Column:
    """A JSON text with its numbers as strings, so that a parser keeps them as
    they are written."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def _field_value(name: str) -> Column:
    """The decoded value of one field, read from the parsed VARIANT.  A JSON
    number in a text field is read from the parse with quoted numbers."""
    if name in INT32_FIELDS:
        return F.try_variant_get("_v", f"$.{name}", "int")
    if name in INT64_FIELDS:
        return F.try_variant_get("_v", f"$.{name}", "bigint")
    as_text = F.try_variant_get("_v", f"$.{name}", "string")
    return F.when(_is_number(name), F.try_variant_get("_written", f"$.{name}", "string")).otherwise(as_text)


def _is_number(name: str) -> Column:
    return F.coalesce(F.col(f"_t_{name}").rlike(_NUMBER_TYPES), F.lit(False))


def decode_messages(messages: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Decode the binary column ``value`` into the eight event fields plus
    ``corrupt`` and ``reason``, keeping the columns ``keep``.

    corrupt: the text is not one JSON object in UTF-8, or a field has the
    wrong JSON type or range (that field becomes NULL, the others keep their
    values).  A NULL or empty payload is all-NULL and not corrupt.
    reason: 'empty', 'malformed', 'no_key' (no create_time) or NULL for a good
    message.

    The decoded row leaves through a one-row generator.  A later filter on its
    fields (say, rejected messages only) then stays above the parse; pushed
    below, it would repeat every parse and check inside the filter."""
    with_good = _checked(messages, keep, value)
    corrupt = F.when(F.col("_empty"), F.lit(False)).otherwise(~F.col("_good"))
    reason = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~F.col("_good"), F.lit("malformed"))
        .when(F.col("_val_create_time").isNull(), F.lit("no_key"))
    )
    decoded = F.struct(
        *[
            F.when(F.col("_is_object") & F.col(f"_ok_{name}"), F.col(f"_val_{name}")).alias(name)
            for name in EVENT_COLUMNS
        ],
        corrupt.alias("corrupt"),
        reason.alias("reason"),
    )
    return with_good.select(*keep, F.inline(F.array(decoded)))


def _checked(messages: DataFrame, keep: list[str], value: str) -> DataFrame:
    """Every field's value, JSON type and whether it is acceptable.

    The text is parsed once as a VARIANT in one projection; the checks and
    values read that column in the next projections, so no parse is
    repeated per field."""
    raw = F.col(value)
    text = raw.cast("string")
    # The parser stops after the first value.  Followed by a mark of its own in
    # an array, the text is one value only if the mark is the second.
    mark = F.xxhash64(text)
    whole = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = messages.select(
        *keep,
        (raw.isNull() | (F.length(raw) == F.lit(0))).alias("_empty"),
        F.try_parse_json(F.when(F.is_valid_utf8(text), whole)).alias("_a"),
        mark.alias("_mark"),
        text.alias("_text"),
    )
    alone = F.try_variant_get("_a", "$[1]", "bigint") == F.col("_mark")
    parsed = parsed.select(*keep, "_empty", F.when(alone, F.try_variant_get("_a", "$[0]", "variant")).alias("_v"), "_text")
    typed = parsed.select(
        *keep,
        "_empty",
        "_v",
        "_text",
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT<"), F.lit(False)).alias("_is_object"),
        *[
            F.schema_of_variant(F.try_variant_get("_v", f"$.{name}", "variant")).alias(f"_t_{name}")
            for name in EVENT_COLUMNS
        ],
    )
    numbers = reduce(lambda a, b: a | b, [_is_number(name) for name in STRING_FIELDS])
    typed = typed.withColumn("_written", F.try_parse_json(F.when(numbers, _quoted_numbers(F.col("_text")))))
    checks = {name: _type_ok(F.col(f"_t_{name}"), name, F.col("_v")) for name in EVENT_COLUMNS}
    checked = typed.select(
        *keep,
        "_empty",
        "_is_object",
        "_v",
        *[F.col(f"_t_{name}") for name in EVENT_COLUMNS],
        *[_field_value(name).alias(f"_val_{name}") for name in EVENT_COLUMNS],
        *[checks[name].alias(f"_ok_{name}") for name in EVENT_COLUMNS],
    )
    fields_ok = F.col("_is_object")
    for name in EVENT_COLUMNS:
        fields_ok = fields_ok & F.col(f"_ok_{name}")
    return checked.withColumn("_good", fields_ok)


def _salvaged_id(name: str) -> Column:
    """An id as sent or, sent as text, the number that its digits make."""
    kind = "int" if name in INT32_FIELDS else "bigint"
    text = F.when(F.col(f"_t_{name}") == "STRING", F.try_variant_get("_v", f"$.{name}", "string"))
    return F.when(F.col(f"_ok_{name}"), F.col(f"_val_{name}")).when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))


def salvage_messages(messages: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """The events in messages that hold one JSON object and name their event by
    a string, each field judged alone: right ones keep their values, ids sent as
    text become numbers, and all others are NULL.  Messages without such an
    event are left out."""
    checked = _checked(messages, keep, value)
    event = F.struct(
        *[
            (_salvaged_id(c) if c in INT32_FIELDS + INT64_FIELDS else F.when(F.col(f"_ok_{c}"), F.col(f"_val_{c}"))).alias(c)
            for c in EVENT_COLUMNS
        ]
    )
    named = F.col("_is_object") & (F.col("_t_create_time") == "STRING")
    return checked.select(*keep, F.inline(F.when(named, F.array(event)).otherwise(F.array())))


def decode_columns_of(messages: DataFrame, value: str = "value") -> DataFrame:
    """Only the decoded fields, ``corrupt`` and ``reason`` of each message."""
    return decode_messages(messages, [], value)


def decode_payload(messages: DataFrame) -> DataFrame:
    """Every message decoded into the eight event fields plus ``corrupt``,
    identified by partition and offset."""
    return decode_messages(messages, ["partition", "offset"]).drop("reason")


def encode_payload(tracking: DataFrame) -> DataFrame:
    """One message per row: ``key`` NULL and ``value`` the UTF-8 JSON object of
    the eight fields.  NULLs are written as JSON null; ids are JSON numbers and
    text is kept exactly."""
    body = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return tracking.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )
