-- Hourly performance per symbol over every staged metric row.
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
hourly AS (
    SELECT symbol,
           time_bucket(INTERVAL 1 HOUR, window_start) AS hour,
           coalesce(cast(round(try_cast(avg(vwap) AS decimal(30,11)), 4) AS double), round(avg(vwap), 4)) AS avg_vwap,
           coalesce(cast(round(try_cast(avg(avg_price) AS decimal(30,11)), 4) AS double), round(avg(avg_price), 4)) AS avg_price,
           coalesce(cast(round(try_cast(min(min_price) AS decimal(30,11)), 4) AS double), round(min(min_price), 4)) AS session_low,
           coalesce(cast(round(try_cast(max(max_price) AS decimal(30,11)), 4) AS double), round(max(max_price), 4)) AS session_high,
           CAST(sum(total_volume) AS BIGINT) AS total_volume,
           CAST(sum(trade_count) AS BIGINT) AS total_trades,
           coalesce(cast(round(try_cast(avg(price_volatility_pct) AS decimal(30,11)), 4) AS double), round(avg(price_volatility_pct), 4)) AS avg_volatility_pct,
           coalesce(cast(round(try_cast(max(max_price) - min(min_price) AS decimal(30,11)), 4) AS double), round(max(max_price) - min(min_price), 4)) AS price_range
    FROM staged
    GROUP BY symbol, time_bucket(INTERVAL 1 HOUR, window_start)
)
SELECT * FROM hourly
