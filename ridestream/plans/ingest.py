"""Trip ingest: decode topic messages and dropped files, quarantine bad lines, encode trips.

The topic feed (``trip_lines``) and the file feed (``trip_files``) carry the
same CSV lines; both go through the strict decoder of
:mod:`ridestream.sources.codec`.  A message or line decodes, is rejected with
a reason, or is skipped when null or blank; the three sets partition the
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridestream.schema import TRIP_COLUMNS
from ridestream.sources import codec

MESSAGE_POSITION = ["msg_id", "kafka_partition", "kafka_offset", "kafka_ts"]
FILE_POSITION = ["file_name", "line_no"]


def trips_decode(lines: DataFrame, fail: bool = False) -> DataFrame:
    """Typed trips of the decodable topic messages, keyed by ``seq = msg_id``.

    With ``fail`` the job stops at the first undecodable message instead of
    leaving it to :func:`trips_rejects`.
    """
    decode = codec.decoded_or_fail if fail else codec.decoded
    return decode(lines, "msg_value", MESSAGE_POSITION).withColumnRenamed("msg_id", "seq")


def trips_rejects(lines: DataFrame) -> DataFrame:
    """Topic messages that fail decoding: ``msg_id, msg_value, reason, field``."""
    return codec.rejected(lines, "msg_value", ["msg_id", "msg_value"])


def trips_csv_scan(files: DataFrame) -> DataFrame:
    """Typed trips of the decodable lines of dropped files, keyed by ``file_name, line_no``."""
    return codec.decoded(files, "line", FILE_POSITION)


def file_rejects(files: DataFrame) -> DataFrame:
    """File lines that fail decoding: ``file_name, line_no, line, reason, field``."""
    return codec.rejected(files, "line", [*FILE_POSITION, "line"])


def trips_encode(trips: DataFrame) -> DataFrame:
    """Every trip as a 17-field CSV line the decoder accepts: ``seq, line``."""
    return trips.select("seq", codec.encode(trips).alias("line"))


_DOUBLE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_STAMP = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _decode_sql(table: str, line: str, keep: str) -> str:
    """DuckDB statement of the decoder over ``table.line``, keeping ``keep`` columns."""
    from ridestream.schema import TRIP_FIELDS
    from pyspark.sql import types as T

    values, checks = [], []
    for i, (name, dtype) in enumerate(TRIP_FIELDS, start=1):
        f = f"p[{i}]"
        if isinstance(dtype, T.StringType):
            values.append(f"{f} AS {name}")
            continue
        if isinstance(dtype, T.TimestampType):
            ok = f"(regexp_full_match({f}, '{_STAMP}') AND try_strptime({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
            values.append(f"try_strptime({f}, '%Y-%m-%d %H:%M:%S') AS {name}")
        elif isinstance(dtype, T.IntegerType):
            ok = f"(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
            values.append(f"TRY_CAST({f} AS INTEGER) AS {name}")
        else:
            ok = f"(regexp_full_match({f}, '{_DOUBLE}') AND TRY_CAST({f} AS DOUBLE) IS NOT NULL)"
            values.append(f"TRY_CAST({f} AS DOUBLE) AS {name}")
        checks.append(f"WHEN NOT {ok} THEN '{name}'")
    return f"""
WITH l AS (
  SELECT *, CASE WHEN suffix({line}, chr(13)) THEN left({line}, length({line}) - 1)
                 ELSE {line} END AS txt FROM {table}),
s AS (SELECT *, string_split(txt, ',') AS p FROM l
      WHERE txt IS NOT NULL AND NOT regexp_full_match(txt, '[ \\t\\n\\r\\f\\v]*')),
c AS (SELECT *, CASE WHEN len(p) <> 17 THEN 'field_count' END AS count_bad,
             CASE WHEN len(p) = 17 THEN CASE {' '.join(checks)} END END AS field FROM s)
SELECT {keep}, count_bad, field, {', '.join(values)} FROM c"""


_MESSAGES = _decode_sql("trip_lines", "msg_value", "msg_id, kafka_partition, kafka_offset, kafka_ts, msg_value")
_FILES = _decode_sql("trip_files", "line", "file_name, line_no, line")

TRIPS_DECODE_SQL = f"""
SELECT msg_id AS seq, kafka_partition, kafka_offset, kafka_ts, {', '.join(TRIP_COLUMNS)}
FROM ({_MESSAGES}) WHERE count_bad IS NULL AND field IS NULL"""

TRIPS_REJECTS_SQL = f"""
SELECT msg_id, msg_value, coalesce(count_bad, 'bad_value') AS reason, field
FROM ({_MESSAGES}) WHERE count_bad IS NOT NULL OR field IS NOT NULL"""

TRIPS_CSV_SCAN_SQL = f"""
SELECT file_name, line_no, {', '.join(TRIP_COLUMNS)}
FROM ({_FILES}) WHERE count_bad IS NULL AND field IS NULL"""
