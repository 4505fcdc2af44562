"""Exact sums and means of bids of any length.

A decimal column holds 38 digits, so sums of large bids would overflow it, and
make the whole query fail.  An amount is therefore kept in parts that are summed
apart: ``low``, the last 12 digits before the point and 16 after it, and ``high``,
up to 28 digits before those.  Both sums have room for ten billion bids.  Nearly
all bids have no ``high`` part.  Bids of over 40 digits before the point count in
double precision (``vast``), and digits after the 16th decimal are rounded away.

Parts are put together once per group: exactly, and then into the nearest double."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal such as '1', '-0.10' or '+2.5' (after trimming).
BID_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_SHORT_BID = r"^[+-]?[0-9]{1,12}(\.[0-9]{1,16})?\z"

LOW_DIGITS = 12
_LOW = "decimal(29,16)"
_HIGH = "decimal(28,0)"
_WIDE = "decimal(38,0)"
_PARTS = ["low", "high", "vast"]


def _unit() -> Column:
    return F.lit(10**LOW_DIGITS).cast("decimal(13,0)")


def is_bid(bid: str | Column = "bid") -> Column:
    """Whether a bid counts: trimmed, it is a plain signed decimal."""
    text = F.trim(F.col(bid) if isinstance(bid, str) else bid)
    return F.coalesce(text.rlike(BID_PATTERN), F.lit(False))


def bid_amount(bid: str | Column = "bid") -> Column:
    """The amount of a bid in parts; NULL if it does not count ('n/a', '1,25',
    'NaN', empty, NULL)."""
    text = F.trim(F.col(bid) if isinstance(bid, str) else bid)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    more = F.length(whole) - F.lit(LOW_DIGITS)
    last = F.concat(sign, F.lit("0"), F.right(whole, F.lit(LOW_DIGITS)), F.regexp_extract(text, r"(\.[0-9]+)\z", 1))
    first = F.concat(sign, F.substring(whole, F.lit(1), more))

    def parts(low: Column, high: Column, vast: Column) -> Column:
        return F.struct(low.cast(_LOW).alias("low"), high.cast(_HIGH).alias("high"), vast.cast("double").alias("vast"))

    none = F.lit(None)
    return (
        F.when(text.rlike(_SHORT_BID), parts(text.try_cast(_LOW), none, none))
        .when(~text.rlike(BID_PATTERN), none)
        .when(more > 28, parts(none, none, text.try_cast("double")))
        .when(more > 0, parts(last.try_cast(_LOW), first.try_cast(_HIGH), none))
        .when(text.isNotNull(), parts(last.try_cast(_LOW), none, none))
    )


def total(amount: str | Column = "amount") -> Column:
    """Aggregate: the sum of amounts, or of such sums, in parts."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.struct(*[F.sum(column[part]).alias(part) for part in _PARTS], F.count(column).alias("n"))


def _is_low(amount: Column) -> Column:
    return amount["high"].isNull() & amount["vast"].isNull()


def _carried(amount: Column, sign: int = 1) -> tuple[Column, Column]:
    """``sign`` times the high and low parts, the low one from 0 up to the unit."""
    low = sign * F.coalesce(amount["low"], F.lit(0)).cast("decimal(38,16)")
    high = sign * F.coalesce(amount["high"], F.lit(0)).cast(_WIDE)
    rest = F.pmod(low, _unit())
    return (high + ((low - rest) / _unit()).cast(_WIDE)).cast(_WIDE), rest.cast("decimal(28,16)")


def _signed(amount: Column, write) -> Column:
    """``write(high, low)`` of the absolute amount, with its sign, as a double."""
    plain, turned = _carried(amount), _carried(amount, -1)
    text = F.when(plain[0] < 0, F.concat(F.lit("-"), write(*turned))).otherwise(write(*plain))
    return F.coalesce(text.try_cast("double"), F.lit(0.0)) + F.coalesce(amount["vast"], F.lit(0.0))


def _written(high: Column, low: Column) -> Column:
    return F.concat(high.cast("string"), F.lpad(low.cast("string"), LOW_DIGITS + 17, "0"))


def as_double(amount: Column) -> Column:
    """An amount, or a sum of amounts, as the nearest double; NULL if none."""
    nothing = reduce(lambda a, b: a & b, [amount[part].isNull() for part in _PARTS])
    return F.when(_is_low(amount), amount["low"].cast("double")).when(~nothing, _signed(amount, _written))


def sort_key(amount: Column) -> Column:
    """Orders sums by their exact value."""
    high, low = _carried(amount)
    return F.struct(F.coalesce(amount["vast"], F.lit(0.0)).alias("vast"), high.alias("high"), low.alias("low"))


def mean(sums: Column) -> Column:
    """The mean behind a ``total``, half-up to 2 places on the exact mean, as a
    double; NULL if nothing was counted."""
    n = sums["n"].cast("decimal(12,0)")

    def written(high: Column, low: Column) -> Column:
        # Long division: what the high part leaves over goes on with the low part.
        left = F.pmod(high, n).cast("decimal(12,0)")
        cents = F.round((left * _unit() + low) / n, 2)
        over = F.when(cents >= _unit(), F.lit(1)).otherwise(F.lit(0)).cast("decimal(1,0)")
        first = ((high - left) / n).cast(_WIDE) + over
        return F.concat(first.cast("string"), F.lpad((cents - over * _unit()).cast("decimal(14,2)").cast("string"), LOW_DIGITS + 3, "0"))

    rounded = F.round(F.try_divide(sums["low"], sums["n"].cast("decimal(20,0)")), 2).cast("double")
    exact = F.when(sums["vast"].isNull(), _signed(sums, written)).otherwise(as_double(sums) / sums["n"])
    return F.when(_is_low(sums), rounded).otherwise(exact)
