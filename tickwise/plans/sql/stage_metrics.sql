-- Staged metric rows: raw metric rows with a symbol, plus price range and volatility percentage.
-- DuckDB SQL over the tables registered as views under their names.
WITH staged AS (
    SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price,
           total_volume, trade_count, processed_at,
           max_price - min_price AS price_range,
           CASE WHEN avg_price > 0 THEN coalesce(cast(round(try_cast((max_price - min_price) / avg_price * 100 AS decimal(30,11)), 4) AS double), round((max_price - min_price) / avg_price * 100, 4)) END
               AS price_volatility_pct
    FROM trade_metric_log
    WHERE symbol IS NOT NULL
)
SELECT * FROM staged
