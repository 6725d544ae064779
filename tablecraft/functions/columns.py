"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hit time is a calendar time with an optional fraction of 1 to 6 digits and
# nothing around it: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss.SSSSSS'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


# A plain decimal number, without exponents, type letters or words such as NaN.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d: str | dt.date | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` where the shift is itself a column."""
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    """``value >> bits`` where the shift is itself a column."""
    return F.call_function("shiftright", value, bits)


def valid_event_time(c: str | Column) -> Column:
    """True when the text is exactly a real calendar time in the accepted shape.

    The pattern pins the shape (the cast alone accepts padding and longer
    fractions); the cast rejects impossible dates and times such as
    February 30 or hour 24. NULL text is not valid.
    """
    text = _col(c)
    return F.coalesce(
        text.rlike(EVENT_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(),
        F.lit(False),
    )


def parse_event_time(c: str | Column) -> Column:
    """The text as a zone-less timestamp, exact to the microsecond; NULL when invalid."""
    text = _col(c)
    return F.when(valid_event_time(text), text.try_cast("timestamp_ntz"))


def tier(
    value: str | Column,
    cutoffs: Sequence[tuple[float, str]],
    default: str,
) -> Column:
    """Label a measure by strict ``>`` cut-offs, checked from the first pair on.

    ``cutoffs`` is a list of ``(threshold, label)`` pairs, highest threshold
    first. A value at a threshold falls to the next label; NULL gets ``default``.
    """
    v = _col(value)
    expr = None
    for threshold, label in cutoffs:
        cond = v > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def token_flag(c: str | Column, token: str) -> Column:
    """Case-sensitive substring test; NULL text gives False."""
    return F.coalesce(_col(c).contains(token), F.lit(False))


def clock_minutes(c: str | Column, seconds_divisor: float = 60.0) -> Column:
    """Minutes from clock text such as ``'34:30'`` (34.5) or ``'12'`` (12.0).

    The text is split at its first colon. The first part is read as a decimal
    number and the second, divided by ``seconds_divisor``, is added to it; with
    no colon the seconds are 0. NULL text, or a part that is not a number,
    gives NULL. The result is a float.
    """
    text = _col(c)
    colon = F.instr(text, ":")
    whole = F.when(colon > 0, F.substring_index(text, ":", 1)).otherwise(text)
    rest = F.when(colon > 0, F.substr(text, colon + 1))
    number = lambda part: F.when(part.rlike(DECIMAL_PATTERN), part.try_cast("double"))
    first = number(whole)
    second = F.when(colon > 0, number(rest)).otherwise(F.lit(0.0))
    return (first + second / F.lit(float(seconds_divisor))).cast("float")


def activity_mask(
    dates: str | Column,
    as_of: str | dt.date | Column,
    days: int = 31,
    top_bit: int = 31,
) -> Column:
    """Encode a list of active dates as a bitmask held in a long.

    The as-of day sets bit ``top_bit``, the day before ``top_bit - 1`` and so
    on for ``days`` days; older or later dates are ignored. Duplicate dates
    set their bit once.
    """
    day0 = _lit_date(as_of)
    in_window = F.filter(
        _col(dates),
        lambda d: (F.datediff(day0, d) >= 0) & (F.datediff(day0, d) < F.lit(days)),
    )
    return F.aggregate(
        in_window,
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(
            shift_left(F.lit(1).cast("long"), F.lit(top_bit) - F.datediff(day0, d))
        ),
    )


def mask_bits(mask: str | Column, width: int = 32) -> Column:
    """A mask as ``width`` binary digits, most significant first, zero-padded."""
    return F.lpad(F.bin(_col(mask)), width, "0")


def row_digest(*columns: str) -> Column:
    """First 16 bytes of the SHA-256 of a row's values, nulls included."""
    return F.unhex(F.left(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256), F.lit(32)))


def json_object(**members: Column) -> Column:
    """A JSON object text with the given members; NULL members are written as null."""
    return F.to_json(
        F.struct(*[m.alias(name) for name, m in members.items()]),
        {"ignoreNullFields": "false"},
    )
