"""Text builders for producer messages and frame CSV lines, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c: Column) -> Column:
    """``c`` as a JSON string literal, quotes and escapes included."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def fixed6(x: Column) -> Column:
    """A number rounded half-to-even to 6 decimals and written with exactly 6 decimals,
    a leading '-' when negative and no exponent; NULL from 10^32 on."""
    return F.bround(x.cast("double"), 6).try_cast("decimal(38,6)").cast("string")


def micros_seconds_text(us: Column) -> Column:
    """Epoch microseconds as seconds with exactly 6 decimals."""
    a = F.abs(us)
    body = F.concat((a / F.lit(1_000_000)).cast("bigint").cast("string"), F.lit("."),
                    F.lpad((a % F.lit(1_000_000)).cast("string"), 6, "0"))
    return F.when(us < 0, F.concat(F.lit("-"), body)).otherwise(body)


def message_key(subject: Column, channel: Column) -> Column:
    """'{"subject": "S", "ch": "C"}' with exactly these spaces."""
    return F.concat(F.lit('{"subject": '), json_string(subject),
                    F.lit(', "ch": '), json_string(channel), F.lit("}"))


def message_value(instr_time: Column, voltage: Column) -> Column:
    """'{"timestamp": T, "v": V}' with T in epoch seconds (6 decimals) and V the
    voltage to 6 decimals, or null."""
    v = F.coalesce(fixed6(voltage), F.lit("null"))
    return F.concat(F.lit('{"timestamp": '), micros_seconds_text(F.unix_micros(instr_time)),
                    F.lit(', "v": '), v, F.lit("}"))


def fixed6_decimal(x: Column) -> Column:
    """As :func:`fixed6` for an exact decimal input (no binary rounding first)."""
    return F.bround(x, 6).cast("decimal(38,6)").cast("string")
