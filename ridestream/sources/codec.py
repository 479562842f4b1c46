"""Decode CSV trip lines into typed columns, reject bad lines, and encode trips back.

A line carries the seventeen trip fields in feed order, comma-separated, with
no header and no quoting.  Decoding is strict and runs entirely in JVM
expressions, so it stays inside whole-stage code generation:

* one trailing carriage return is dropped; an empty or all-white-space line
  is skipped, as is a missing (null) message;
* the line splits on every comma and must give exactly 17 fields, else it is
  rejected with reason ``field_count``;
* strings are kept verbatim; timestamps must read ``yyyy-MM-dd HH:mm:ss`` as a
  real UTC date and time; the duration is an optional minus and digits that
  fit an int; the ten amounts and coordinates are plain decimal numbers
  (optional sign, digits, point, exponent) with no spaces.  Otherwise the line
  is rejected with reason ``bad_value`` and the first failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.schema import TRIP_FIELDS

OK, SKIP, REJECT = "ok", "skip", "reject"
FIELD_COUNT, BAD_VALUE = "field_count", "bad_value"

# Accepted text of the timestamp, integer and decimal fields.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INTEGER_TEXT = r"^-?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _parse(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, field is valid) for one field's text."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, T.TimestampType):
        value = F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss VV"))
        value = F.when(text.rlike(TIMESTAMP_TEXT), value)
    elif isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    else:
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return value, value.isNotNull()


def decode(df: DataFrame, line: str) -> DataFrame:
    """Add ``status``, ``reason``, ``field`` and the seventeen typed trip fields.

    ``status`` is ``ok`` for a decoded line, ``skip`` for a null or blank one
    and ``reject`` otherwise; typed fields are set only when ``ok``.  Each
    field is parsed once, in its own projection, and the checks read the
    parsed columns.
    """
    raw = F.col(line)
    text = F.when(raw.endswith("\r"), F.expr(f"substring(`{line}`, 1, length(`{line}`) - 1)")).otherwise(raw)
    staged = df.select("*", text.alias("_text")).select(
        "*", F.split(F.col("_text"), ",", -1).alias("_parts"),
        (F.col("_text").isNull() | F.col("_text").rlike(r"^\s*$")).alias("_blank"))
    parsed = staged.select(
        "*", (F.size("_parts") == len(TRIP_FIELDS)).alias("_count_ok"),
        *[_parse(F.get(F.col("_parts"), i), dtype)[0].alias(f"_v{i}")
          for i, (_, dtype) in enumerate(TRIP_FIELDS)])
    first_bad = F.coalesce(*[F.when(F.col(f"_v{i}").isNull(), F.lit(name))
                             for i, (name, dtype) in enumerate(TRIP_FIELDS)
                             if not isinstance(dtype, T.StringType)])
    checked = parsed.select("*", first_bad.alias("_bad")).select(
        "*", F.when(F.col("_blank"), F.lit(SKIP))
        .when(~F.col("_count_ok") | F.col("_bad").isNotNull(), F.lit(REJECT))
        .otherwise(F.lit(OK)).alias("status"))
    is_ok = F.col("status") == OK
    return checked.select(
        *df.columns, "status",
        F.when(F.col("status") == REJECT,
               F.when(~F.col("_count_ok"), F.lit(FIELD_COUNT)).otherwise(F.lit(BAD_VALUE))).alias("reason"),
        F.when((F.col("status") == REJECT) & F.col("_count_ok"), F.col("_bad")).alias("field"),
        *[F.when(is_ok, F.col(f"_v{i}")).cast(dtype).alias(name)
          for i, (name, dtype) in enumerate(TRIP_FIELDS)])


def _pick(df: DataFrame, line: str, status: str, columns: list) -> DataFrame:
    """Rows of one status with the given columns.

    The rows are picked with a generator rather than a filter: a filter on
    the status would be pushed below the parsing projection and parse every
    field a second time.
    """
    out = decode(df, line)
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    chosen = F.when(F.col("status") == status, F.array(F.struct(*cols))).otherwise(F.array())
    return out.select(F.inline(chosen))


def decoded(df: DataFrame, line: str, keep: list[Column]) -> DataFrame:
    """The decodable lines: ``keep`` columns and the seventeen typed fields."""
    return _pick(df, line, OK, [*keep, *[n for n, _ in TRIP_FIELDS]])


def decoded_or_fail(df: DataFrame, line: str, keep: list[Column]) -> DataFrame:
    """Like :func:`decoded`, but the job fails on the first line that does not decode."""
    out = decode(df, line)
    failure = F.when(F.col("status") == REJECT, F.raise_error(F.concat(
        F.lit("undecodable trip line ("), F.col("reason"), F.lit(" "),
        F.coalesce(F.col("field"), F.lit("")), F.lit("): "), F.col(line))))
    checked = out.select("*", failure.alias("_check"))
    chosen = F.when(F.col("_check").isNull() & (F.col("status") == OK),
                    F.array(F.struct(*keep, *[n for n, _ in TRIP_FIELDS])))
    return checked.select(F.inline(F.coalesce(chosen, F.array())))


def rejected(df: DataFrame, line: str, keep: list[Column]) -> DataFrame:
    """The lines that fail: ``keep`` columns, ``reason`` and ``field``."""
    return _pick(df, line, REJECT, [*keep, "reason", "field"])


def _number_text(value: Column) -> Column:
    """A double as plain decimal text with all its digits and no exponent."""
    text = value.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), r"(?<=.)0+$", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, F.rpad(digits, exponent + 1, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)


def encode(df: DataFrame) -> Column:
    """One CSV line of the seventeen trip fields; a null field becomes an empty field.

    Timestamps are written in UTC whatever the session zone.  All seventeen
    fields are written, ``mta_tax`` included, so the decoder reads the line
    back to the same values.
    """
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    parts = []
    for name, dtype in TRIP_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            utc = c if zone == "UTC" else F.to_utc_timestamp(c, zone)
            text = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(dtype, T.DoubleType):
            text = _number_text(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)
