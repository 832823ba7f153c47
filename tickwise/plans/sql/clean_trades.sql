-- Valid raw trades with their trade value.
-- DuckDB SQL over the tables registered as views under their names.
WITH clean AS (
    SELECT symbol, price, size, exchange, timestamp, ingested_at, loaded_at,
           price * size AS trade_value
    FROM landed_trades
    WHERE price > 0 AND size > 0 AND symbol IS NOT NULL
)
SELECT * FROM clean
