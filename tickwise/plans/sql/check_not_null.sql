-- Not-null tests of the staging layer.
-- DuckDB SQL over the tables registered as views under their names.
WITH clean AS (
    SELECT symbol, price, size, exchange, timestamp, ingested_at, loaded_at,
           price * size AS trade_value
    FROM landed_trades
    WHERE price > 0 AND size > 0 AND symbol IS NOT NULL
),
staged AS (
    SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price,
           total_volume, trade_count, processed_at,
           max_price - min_price AS price_range,
           CASE WHEN avg_price > 0 THEN coalesce(cast(round(try_cast((max_price - min_price) / avg_price * 100 AS decimal(30,11)), 4) AS double), round((max_price - min_price) / avg_price * 100, 4)) END
               AS price_volatility_pct
    FROM trade_metric_log
    WHERE symbol IS NOT NULL
),
counts AS (
    SELECT 'stg_trades.symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS n FROM clean
    UNION ALL SELECT 'stg_trades.price', count(*) FILTER (WHERE price IS NULL) FROM clean
    UNION ALL SELECT 'stg_trades.size', count(*) FILTER (WHERE size IS NULL) FROM clean
    UNION ALL SELECT 'stg_trade_metrics.symbol', count(*) FILTER (WHERE symbol IS NULL) FROM staged
    UNION ALL SELECT 'stg_trade_metrics.vwap', count(*) FILTER (WHERE vwap IS NULL) FROM staged
)
SELECT check_name, CAST(n AS BIGINT) AS observed, n = 0 AS passed FROM counts
