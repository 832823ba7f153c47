-- Staged trade symbols that are not listed instruments.
-- DuckDB SQL over the tables registered as views under their names.
WITH clean AS (
    SELECT symbol, price, size, exchange, timestamp, ingested_at, loaded_at,
           price * size AS trade_value
    FROM landed_trades
    WHERE price > 0 AND size > 0 AND symbol IS NOT NULL
)
SELECT symbol, CAST(count(*) AS BIGINT) AS row_count
FROM clean
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments)
GROUP BY symbol
