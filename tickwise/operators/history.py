"""A trusted trade history by trading day, with a quarantine for every message that is not part of it.

Senders pad symbols, write them in other letter widths or cases, and repeat
messages.  Symbols are repaired once per spelling, not once per message; the
spellings then join the instrument list, and the few that match are what the
messages meet.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwise.operators.market import without_copies
from tickwise.session import stored
from tickwise.sources import messages

HISTORY_SCHEMA = "symbol string, price double, size int, exchange string, timestamp timestamp, ingested_at timestamp, trade_date date"
QUARANTINE_SCHEMA = "key binary, value binary, reasons array<string>"


def repair_symbol(symbol: str) -> str:
    """Plain letter forms (NFKC) in upper case, without white space or invisible format characters at the ends."""
    text = unicodedata.normalize("NFKC", symbol)
    visible = [i for i, char in enumerate(text) if not char.isspace() and unicodedata.category(char) != "Cf"]
    return text[visible[0]:visible[-1] + 1].upper() if visible else ""


def listed_spellings(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """(symbol, listed): each spelling found in ``trades`` whose repaired form is an instrument's symbol."""
    repaired = F.pandas_udf(lambda symbols: symbols.map(repair_symbol), StringType())
    spellings = trades.select("symbol").where("symbol IS NOT NULL").distinct().withColumn("listed", repaired("symbol"))
    return spellings.join(instruments.select(F.col("symbol").alias("listed")).distinct(), "listed").select("symbol", "listed")


def judged_messages(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every distinct message, decoded, with its ``listed`` symbol and the ``reasons`` that speak against it."""
    decoded = stored(messages.parse_trades(without_copies(feed), F.col("key"), F.col("value")).drop("trade_value"), "decoded_trades")
    rules = {
        "symbol is not listed": F.col("listed").isNotNull(),
        "timestamp is missing": F.col("timestamp").isNotNull(),
        "price is not positive": (F.col("price") > 0) & ~F.isnan("price"),
        "size is not positive": F.col("size") > 0,
    }
    broken = F.array_compact(F.array(*(F.when(~F.coalesce(kept, F.lit(False)), reason) for reason, kept in rules.items())))
    return decoded.join(stored(listed_spellings(decoded, instruments), "listed_spellings"), "symbol", "left").withColumn("reasons", broken)


def store_history(feed: DataFrame, instruments: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted trades to ``folder``/trades by trading day and all other messages to ``folder``/quarantine; both as read back.

    Accepted trades are dealt out by ranges of day, symbol and time, so a busy
    day is written by several tasks and a quiet one makes few files.
    """
    judged = judged_messages(feed, instruments)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    accepted = judged.where(F.size("reasons") == 0).select(F.col("listed").alias("symbol"), "price", "size", "exchange", "timestamp", "ingested_at", day.alias("trade_date"))
    accepted.repartitionByRange("trade_date", "symbol", "timestamp").write.partitionBy("trade_date").parquet(f"{folder}/trades")
    judged.where(F.size("reasons") > 0).select("key", "value", "reasons").write.parquet(f"{folder}/quarantine")
    read = feed.sparkSession.read
    history = read.schema(HISTORY_SCHEMA).parquet(f"{folder}/trades")
    return history.select("trade_date", *(c for c in history.columns if c != "trade_date")), read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
