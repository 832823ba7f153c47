-- The newest revision of every (window, symbol) in the metric log.
-- DuckDB SQL over the tables registered as views under their names.
WITH latest AS (
    SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price,
           total_volume, trade_count, processed_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY window_start, window_end, symbol
                 ORDER BY processed_at DESC, trade_count DESC, total_volume DESC NULLS LAST,
                          vwap DESC NULLS LAST, avg_price DESC NULLS LAST,
                          min_price DESC NULLS LAST, max_price DESC NULLS LAST) AS rn
          FROM trade_metric_log)
    WHERE rn = 1
)
SELECT * FROM latest
