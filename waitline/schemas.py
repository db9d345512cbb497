"""Declared schemas of every stored table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANES = ("wait_time", "wait_time_priority", "wait_time_pre_check", "wait_time_clear")

READINGS = _struct(
    ("airport", S), ("checkpoint", S), ("datetime", TS), ("date", DT), ("time", TS),
    ("timezone", S), ("holiday_travel", B), ("wait_time", I), ("wait_time_priority", I),
    ("wait_time_pre_check", I), ("wait_time_clear", I),
)
READING_COLUMNS = [f.name for f in READINGS.fields]

HOURS = _struct(
    ("airport", S), ("timezone", S), ("checkpoint", S), ("window_seq", I), ("day_of_week", S),
    ("open_time_gen", TS), ("close_time_gen", TS), ("open_time_prechk", TS),
    ("close_time_prechk", TS), ("open_time_clear", TS), ("close_time_clear", TS),
    ("entry_timestamp", TS), ("is_active", B),
)
HOURS_COLUMNS = [f.name for f in HOURS.fields]

SUMMARY = _struct(
    ("airport", S), ("checkpoint", S), ("weekday", S), ("bucket_time", S),
    ("avg_time_std", D), ("max_time_std", D), ("avg_time_tsa_precheck", D),
    ("max_time_tsa_precheck", D), ("avg_time_clear", D), ("max_time_clear", D),
    ("is_active", B),
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

ISSUES = _struct(("check", S), ("airport", S), ("checkpoint", S), ("detail", S))

PAYLOADS = _struct(
    ("payload_id", L), ("airport", S), ("request_key", S), ("fetched_at", TS), ("body", S),
)

# Payloads as they land, with the time of the delivery that brought them.
LANDED = T.StructType([*PAYLOADS.fields, T.StructField("landed_at", TS)])

FEED_KEYS = _struct(("airport", S), ("key", S), ("zone_id", I), ("checkpoint", S), ("lane", S))

OPEN_POLLS = _struct(("checkpoint", S), ("lane", S), ("poll_time", TS), ("is_open", B))

ATTEMPTS = _struct(
    ("cycle_time", TS), ("airport", S), ("attempt", I), ("success", B),
    ("error_message", S), ("duration_seconds", D),
)

RUNS = _struct(
    ("host_label", S), ("scraper", S), ("cycle_num", I), ("run_start", TS), ("run_end", TS),
    ("duration_sec", D), ("status", S), ("rows_inserted", I), ("error_message", S),
)

RUN_LOG = _struct(("value", S))

REQUESTS = _struct(("airport", S), ("checkpoint", S), ("weekday", S), ("time", S))

AIRPORT_CODES = _struct(
    ("Airport_ID", I), ("Airport_Name", S), ("Airport_City", S), ("Airport_Country", S),
    ("IATA_Code", S), ("ICAO_Code", S), ("Latitude", D), ("Longitude", D), ("Altitude", I),
    ("Timezone", D), ("DST", S), ("TZ_db_Timezone", S), ("Type", S), ("Source", S),
)

# Normalised feed output: one row per payload and checkpoint.
FEED_READINGS = _struct(
    ("payload_id", L), ("airport", S), ("checkpoint", S), ("datetime", TS), ("date", DT),
    ("time", TS), ("timezone", S), ("wait_time", I), ("wait_time_priority", I),
    ("wait_time_pre_check", I), ("wait_time_clear", I),
)
FEED_COLUMNS = [f.name for f in FEED_READINGS.fields]

QUARANTINE = _struct(
    ("payload_id", L), ("airport", S), ("request_key", S), ("fetched_at", TS), ("reason", S),
)

LANDINGS = _struct(("payload_id", L), ("request_key", S), ("landed_at", TS))

TABLES: dict[str, T.StructType] = {
    "readings": READINGS,
    "checkpoint_hours": HOURS,
    "payloads": PAYLOADS,
    "landings": LANDINGS,
    "feed_keys": FEED_KEYS,
    "open_polls": OPEN_POLLS,
    "attempts": ATTEMPTS,
    "runs": RUNS,
    "run_log": RUN_LOG,
    "requests": REQUESTS,
    "airport_codes": AIRPORT_CODES,
}
