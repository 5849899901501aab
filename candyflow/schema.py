"""Schemas and value domains of the game's records."""

from __future__ import annotations

from pyspark.sql import types as T

# Candy colours and decorations in declaration order; the order defines the candy sort.
COLORS = ("RED", "PURPLE", "ORANGE", "YELLOW", "BLUE", "GREEN")
DECOS = ("PLAIN", "HSTRIPES", "VSTRIPES", "WRAPPED")

# Probability of each decoration in synthetic events: PLAIN is drawn with p = 0.7, otherwise
# one of the four is drawn uniformly, giving 0.775 PLAIN and 0.075 for each other one.
DECO_WEIGHTS = (0.775, 0.075, 0.075, 0.075)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = 1440

CANDY = T.StructType(
    [
        T.StructField("color", T.StringType(), True),
        T.StructField("deco", T.StringType(), True),
    ]
)

# One crush event as delivered: client event id, event time, handle, candy, time of day in
# microseconds since midnight and the arrival micro-batch.
CRUSH_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("candy", CANDY, True),
        T.StructField("time_us", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

CRUSH_COLUMNS = tuple(f.name for f in CRUSH_LOG.fields)

# The player dimension: one row per handle.
HOME_CITIES = T.StructType(
    [
        T.StructField("user", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

# Records of the crush topic as stored from the broker.
CRUSH_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("msg_ts", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

# Ticks of a rate source.
RATE_TICKS = T.StructType(
    [
        T.StructField("tick", T.LongType(), True),
        T.StructField("tick_ts", T.TimestampType(), True),
    ]
)

# A crush decoded from a broker message: candy fields flattened, plus home city and time.
DECODED_CRUSH = T.StructType(
    [
        T.StructField("color", T.StringType(), True),
        T.StructField("deco", T.StringType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("time_us", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

# Output of the flushing stream aggregations.
FLUSH_RESULT = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("key_count", T.LongType(), True),
        T.StructField("user_count", T.MapType(T.StringType(), T.LongType()), True),
    ]
)

TABLES = {
    "crush_log": CRUSH_LOG,
    "home_cities": HOME_CITIES,
    "crush_messages": CRUSH_MESSAGES,
    "rate_ticks": RATE_TICKS,
}
