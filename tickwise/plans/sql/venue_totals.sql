-- Trading totals by venue, symbol and hour, with every subtotal.
-- DuckDB SQL over the tables registered as views under their names.
WITH trades AS (
    SELECT DISTINCT symbol, price, size, exchange, timestamp, ingested_at, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour
    FROM landed_trades
    WHERE price > 0 AND NOT isnan(price) AND size > 0 AND symbol IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(exchange) = 0 THEN 'exchange' END, CASE WHEN grouping(symbol) = 0 THEN 'symbol' END,
                 CASE WHEN grouping(hour) = 0 THEN 'hour' END) AS grouped_by,
       exchange, symbol, hour, count(*) AS trade_count, CAST(sum(size) AS BIGINT) AS volume, sum(price * size) AS traded_value
FROM trades
GROUP BY CUBE (exchange, symbol, hour)
