"""Fixed schemas of messages and tables.

Messages are decoded against a hand-written, all-nullable schema; nothing is
inferred.  Times travel as text and are parsed separately (see
``timestamps``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trade message fields, in the order senders write them.
TRADE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

# Quote message fields, in the order senders write them.
QUOTE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bid_price", T.DoubleType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("bid_size", T.IntegerType()),
    T.StructField("ask_size", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

# Envelope of a message on a topic, as a message-broker source yields it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TRADE_COLUMNS = ["symbol", "price", "size", "exchange", "timestamp", "ingested_at"]
QUOTE_COLUMNS = ["symbol", "bid_price", "ask_price", "bid_size", "ask_size",
                 "timestamp", "ingested_at"]
RAW_TRADE_COLUMNS = TRADE_COLUMNS + ["loaded_at"]

METRIC_COLUMNS = ["window_start", "window_end", "symbol", "vwap", "avg_price", "min_price",
                  "max_price", "total_volume", "trade_count", "processed_at"]
STAGED_METRIC_COLUMNS = METRIC_COLUMNS + ["price_range", "price_volatility_pct"]
HOURLY_COLUMNS = ["symbol", "hour", "avg_vwap", "avg_price", "session_low", "session_high",
                  "total_volume", "total_trades", "avg_volatility_pct", "price_range"]
ANOMALY_COLUMNS = ["window_start", "window_end", "symbol", "vwap", "mean_vwap", "stddev_vwap",
                   "deviation", "is_anomaly"]

# The raw trades table as the landing stream writes it.
RAW_TRADE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("avg_vwap", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("session_low", T.DoubleType()),
    T.StructField("session_high", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("total_trades", T.LongType()),
    T.StructField("avg_volatility_pct", T.DoubleType()),
    T.StructField("price_range", T.DoubleType()),
])
