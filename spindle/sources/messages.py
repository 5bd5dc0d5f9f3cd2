"""Decode keyed sample messages into typed samples, and quarantine the rest.

A message carries a JSON key ``{"subject": S, "ch": C}`` and a JSON value
``{"timestamp": T, "v": V}`` (epoch seconds and microvolts). Parsing stays on the
JVM: texts exactly as producers write them are read by a pattern. Any other text is parsed
once per column into a variant, from which member types are read, at several times the cost.
Every record gets either a typed sample row or the first reason it fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ("ingest_time", "subject_id", "channel", "instr_time", "voltage",
                  "partition", "offset")

REJECT_REASONS = ("key_missing", "key_invalid", "subject_missing", "channel_missing",
                  "value_missing", "value_invalid", "time_missing")

_JSON_SPACE = " \t\r\n"
# Put after a text while it is parsed: the parser stops after the first value, so this is
# the second and last element only if nothing but that value stood in the text.
_END = "end of record"
# Seconds from the years 1 to 9999, which timestamps can hold.
_EARLIEST, _LATEST = -62_135_596_800, 253_402_300_799
# Keys and values as producers write them: ASCII without escapes, and numbers that fit a small decimal.
_TEXT = r'"([ !#-\[\]-~]*)"'
_DECIMAL = r"(-?(?:0|[1-9][0-9]{0,9})(?:\.[0-9]{1,8})?)"
_PLAIN_KEY = rf'^\{{"subject": {_TEXT}, "ch": {_TEXT}\}}\z'
_PLAIN_VALUE = rf'^\{{"timestamp": {_DECIMAL}, "v": {_DECIMAL}\}}\z'
_NUMBER = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _is_plain(data: Column, pattern: str) -> Column:
    return F.coalesce(data.cast("string").rlike(pattern), F.lit(False))


def _parse_whole(data: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), data.cast("string"), F.lit(f',"{_END}"]')))


def _is_json_object(data: Column, parsed: Column) -> Column:
    """True when ``data`` is UTF-8 text of exactly one JSON object (``parsed`` by ``_parse_whole``)."""
    text = data.cast("string")
    alone = (F.try_variant_get(parsed, "$[1]", "string") == _END) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(alone & F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{") & F.is_valid_utf8(text), F.lit(False))


def _member(parsed: Column, name: str, kinds: tuple[str, ...], to: str) -> Column:
    """The object's member ``name`` as type ``to``, NULL unless its JSON type is one of ``kinds``."""
    path = f"$[0].{name}"
    kind = F.substring_index(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")), "(", 1)
    return F.when(kind.isin(*kinds), F.try_variant_get(parsed, path, to))


def _epoch_micros_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (decimal) to a timestamp, digits below the microsecond cut off."""
    cut = F.when(seconds >= 0, F.floor(seconds, 6)).otherwise(F.ceil(seconds, 6))
    return F.timestamp_seconds(cut)


def _once(**fields: Column) -> Column:
    """``fields`` as columns made by a one-row generator, which keeps the optimizer from copying their
    expressions into every filter and column that uses them."""
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in fields.items()])))


def parse_messages(raw: DataFrame, keep: Sequence[str] = (), voltage: str = "float") -> DataFrame:
    """Every input row with its decoded fields and ``reason`` (NULL when accepted).

    ``raw`` has the message stream's columns: key, value (binary), partition,
    offset and timestamp (the record time). Columns named in ``keep`` are passed on;
    ``voltage`` is the type that voltages take.
    """
    given = ["key", "value", "partition", "offset", "ingest_time", *keep]
    key, value, plain_key, plain_value = map(F.col, ("_key", "_value", "_plain_key", "_plain_value"))
    df = raw.select("key", "value", "partition", "offset", F.col("timestamp").alias("ingest_time"), *keep,
                    _once(_plain_key=_is_plain(F.col("key"), _PLAIN_KEY), _plain_value=_is_plain(F.col("value"), _PLAIN_VALUE)))
    df = df.select(*given, "_plain_key", "_plain_value", _once(_key=F.when(~plain_key, _parse_whole(F.col("key"))),
                                                               _value=F.when(~plain_value, _parse_whole(F.col("value")))))

    def read(plain: Column, name: str, pattern: str, group: int, to: str, member: Column) -> Column:
        return F.when(plain, F.regexp_extract(F.col(name).cast("string"), pattern, group).cast(to)).otherwise(member)

    df = df.select(*given, _once(
        _key_ok=plain_key | _is_json_object(F.col("key"), key),
        subject_id=read(plain_key, "key", _PLAIN_KEY, 1, "string", _member(key, "subject", ("STRING",), "string")),
        channel=read(plain_key, "key", _PLAIN_KEY, 2, "string", _member(key, "ch", ("STRING",), "string")),
        _value_ok=plain_value | _is_json_object(F.col("value"), value),
        _seconds=read(plain_value, "value", _PLAIN_VALUE, 1, "decimal(38,18)", _member(value, "timestamp", _NUMBER, "decimal(38,18)")),
        # by way of a decimal, as numbers in a variant are
        voltage=read(plain_value, "value", _PLAIN_VALUE, 2, "decimal(18,8)", _member(value, "v", _NUMBER, "double")).cast("double").cast(voltage)))
    time_ok = F.coalesce(F.col("_seconds").between(_EARLIEST, _LATEST), F.lit(False))
    reason = (F.when(F.col("key").isNull(), "key_missing")
              .when(~F.col("_key_ok"), "key_invalid")
              .when(F.col("subject_id").isNull(), "subject_missing")
              .when(F.col("channel").isNull(), "channel_missing")
              .when(F.col("value").isNull(), "value_missing")
              .when(~F.col("_value_ok"), "value_invalid")
              .when(~time_ok, "time_missing"))
    return df.select(*given, "subject_id", "channel", F.when(time_ok, _epoch_micros_to_timestamp(F.col("_seconds"))).alias("instr_time"),
                     "voltage", reason.alias("reason"))


def decode_messages(raw: DataFrame, distinct: bool = True, keep: Sequence[str] = (), voltage: str = "float") -> DataFrame:
    """Accepted records as samples: ingest_time, subject_id, channel, instr_time,
    voltage, partition, offset, and the columns named in ``keep``.

    With ``distinct`` a record stored more than once (same partition and offset) gives
    one row. Jobs that group samples anyway pass ``distinct=False`` and remove the
    copies inside their own grouping, which saves a shuffle.
    """
    df = parse_messages(raw, keep, voltage).where(F.col("reason").isNull()).select(*SAMPLE_COLUMNS, *keep)
    return df.dropDuplicates(["partition", "offset"]) if distinct else df


def reject_messages(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that cannot become samples: partition, offset, key, value, reason."""
    df = (parse_messages(raw).where(F.col("reason").isNotNull())
          .select("partition", "offset", "key", "value", "reason"))
    return df.dropDuplicates(["partition", "offset"]) if distinct else df


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Persist rejected records, replacing an earlier run's output at ``path``."""
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
