-- Per-symbol mean and sample standard deviation of staged VWAP.
-- DuckDB SQL over the tables registered as views under their names.
WITH staged AS (
    SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price,
           total_volume, trade_count, processed_at,
           max_price - min_price AS price_range,
           CASE WHEN avg_price > 0 THEN coalesce(cast(round(try_cast((max_price - min_price) / avg_price * 100 AS decimal(30,11)), 4) AS double), round((max_price - min_price) / avg_price * 100, 4)) END
               AS price_volatility_pct
    FROM trade_metric_log
    WHERE symbol IS NOT NULL
),
stats AS (
    SELECT symbol, coalesce(cast(round(try_cast(avg(vwap) AS decimal(30,11)), 4) AS double), round(avg(vwap), 4)) AS mean_vwap, coalesce(cast(round(try_cast(stddev_samp(vwap) AS decimal(30,11)), 4) AS double), round(stddev_samp(vwap), 4)) AS stddev_vwap
    FROM staged
    GROUP BY symbol
)
SELECT * FROM stats
