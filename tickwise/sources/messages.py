"""Decoding and encoding of trade and quote messages.

A message's ``value`` is UTF-8 JSON.  Decoding keeps one row per message:
fields are matched by exact name, unknown fields are ignored, a field that
cannot be read as its type becomes NULL while the others are kept, and a
value that does not start with a complete JSON object gives NULL in every
field.  Invalid UTF-8 bytes decode to U+FFFD.  Prices are JSON numbers; the
bare token ``NaN`` is NaN, while quoted text is never a number.  Times are
strict ISO-8601 (see ``functions.timestamps``).

Everything here is a column expression evaluated inside the JVM, so it runs
in whole-stage code generation next to the scan, in batch and in streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import (QUOTE_COLUMNS, QUOTE_MESSAGE_SCHEMA, TRADE_COLUMNS,
                                        TRADE_MESSAGE_SCHEMA)
from tickwise.functions.timestamps import parse_iso_timestamp

# The time at which a message arrived, as a column to keep when it is decoded.
ARRIVAL = "arrived_at"


def arrival() -> Column:
    return F.col("timestamp").alias(ARRIVAL)


# Of the tokens that are no JSON numbers only a bare NaN counts.  Spark's reader
# also turns infinities and the quoted text "NaN" into doubles; those become NULL.
_QUOTED_FIELD = r'"{name}"\s*:\s*"'


def _number_field(decoded: Column, text: Column, name: str) -> Column:
    value = decoded[name]
    quoted = text.rlike(_QUOTED_FIELD.format(name=name))
    no_number = (F.abs(value) == F.lit(float("inf"))) | (F.isnan(value) & quoted)
    return F.when(no_number, F.lit(None).cast("double")).otherwise(value)


def _decoded(feed: DataFrame, schema, *kept: Column) -> DataFrame:
    """One struct column ``_d`` with the decoded fields, plus the text ``_text`` and the columns ``kept``.

    The decode sits under a one-row ``inline``.  Without it, Catalyst would
    rewrite a later filter on a decoded field (such as the window's
    non-NULL timestamp test) into an expression on the raw text and run the
    JSON parser once for the filter and again for the projection; a
    generator is a boundary such predicates are not pushed through.
    """
    text = F.col("value").cast("string")
    decoded = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return feed.select(F.inline(F.array(F.struct(text.alias("_text"), decoded.alias("_d"), *kept))))


def _kept_names(decoded: DataFrame) -> list[str]:
    return [name for name in decoded.columns if name not in ("_text", "_d")]


def parse_trades(feed: DataFrame, *kept: Column) -> DataFrame:
    """Decode trade messages into typed trades plus ``trade_value``.

    ``trade_value = price * size``, unrounded, NULL if either is NULL.
    Columns of the envelope named in ``kept`` stay beside the decoded fields.
    """
    decoded = _decoded(feed, TRADE_MESSAGE_SCHEMA, *kept)
    return (decoded
            .select(
                F.col("_d.symbol").alias("symbol"),
                _number_field(F.col("_d"), F.col("_text"), "price").alias("price"),
                F.col("_d.size").alias("size"),
                F.col("_d.exchange").alias("exchange"),
                parse_iso_timestamp(F.col("_d.timestamp")).alias("timestamp"),
                parse_iso_timestamp(F.col("_d.ingested_at")).alias("ingested_at"),
                *_kept_names(decoded))
            .withColumn("trade_value", F.col("price") * F.col("size")))


def parse_quotes(feed: DataFrame, *kept: Column) -> DataFrame:
    """Decode quote messages into typed quotes; crossed or locked quotes stay.  ``kept`` as for trades."""
    decoded = _decoded(feed, QUOTE_MESSAGE_SCHEMA, *kept)
    return (decoded
            .select(
                F.col("_d.symbol").alias("symbol"),
                _number_field(F.col("_d"), F.col("_text"), "bid_price").alias("bid_price"),
                _number_field(F.col("_d"), F.col("_text"), "ask_price").alias("ask_price"),
                F.col("_d.bid_size").alias("bid_size"),
                F.col("_d.ask_size").alias("ask_size"),
                parse_iso_timestamp(F.col("_d.timestamp")).alias("timestamp"),
                parse_iso_timestamp(F.col("_d.ingested_at")).alias("ingested_at"),
                *_kept_names(decoded)))


# Wire format of message times: UTC, six fraction digits, no offset.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_messages(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Encode rows as topic messages keyed by symbol.

    ``key`` is the symbol's UTF-8 bytes (NULL for a NULL symbol); ``value``
    is one JSON object with ``columns`` in order, NULLs written as ``null``
    and timestamps as UTC text with six fraction digits.
    """
    columns = columns or TRADE_COLUMNS
    body = F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT,
                      "timeZone": "UTC"})
    body = _bare_non_finite(rows, columns, body)
    return rows.select(F.encode(F.col("symbol"), "UTF-8").alias("key"),
                       F.encode(body, "UTF-8").alias("value"))


def _bare_non_finite(rows: DataFrame, columns: list[str], body: Column) -> Column:
    """Write NaN and infinities as bare tokens, as senders do, not as quoted text.

    Only rows holding such a value pay for the rewrite.
    """
    doubles = [f.name for f in rows.schema.fields
               if f.name in columns and f.dataType.typeName() == "double"]
    if not doubles:
        return body
    fixed = body
    non_finite = F.lit(False)
    for name in doubles:
        fixed = F.regexp_replace(fixed, f'([{{,])"{name}":"(NaN|Infinity|-Infinity)"',
                                 f'$1"{name}":$2')
        value = F.col(name)
        non_finite = non_finite | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(F.coalesce(non_finite, F.lit(False)), fixed).otherwise(body)


def encode_trade_messages(trades: DataFrame) -> DataFrame:
    return encode_messages(trades, TRADE_COLUMNS)


def encode_quote_messages(quotes: DataFrame) -> DataFrame:
    return encode_messages(quotes, QUOTE_COLUMNS)
