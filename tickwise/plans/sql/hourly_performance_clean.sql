-- Hourly performance from the window metrics of valid raw trades.
-- DuckDB SQL over the tables registered as views under their names.
WITH clean AS (
    SELECT symbol, price, size, exchange, timestamp, ingested_at, loaded_at,
           price * size AS trade_value
    FROM landed_trades
    WHERE price > 0 AND size > 0 AND symbol IS NOT NULL
),
clean_windows AS (
WITH slots AS (
    SELECT *, to_timestamp((epoch_us(timestamp) // 30000000) * 30) AS slot
    FROM clean
    WHERE timestamp IS NOT NULL
),
windowed AS (
    SELECT slot AS window_start, *  FROM slots
    UNION ALL
    SELECT slot - INTERVAL 30 SECOND AS window_start, * FROM slots
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       coalesce(cast(round(try_cast(sum(trade_value) / nullif(sum(size), 0) AS decimal(30,11)), 4) AS double), round(sum(trade_value) / nullif(sum(size), 0), 4)) AS vwap,
       coalesce(cast(round(try_cast(avg(price) AS decimal(30,11)), 4) AS double), round(avg(price), 4)) AS avg_price,
       coalesce(cast(round(try_cast(min(price) AS decimal(30,11)), 4) AS double), round(min(price), 4)) AS min_price,
       coalesce(cast(round(try_cast(max(price) AS decimal(30,11)), 4) AS double), round(max(price), 4)) AS max_price,
       CAST(sum(size) AS BIGINT) AS total_volume,
       CAST(count(*) AS BIGINT) AS trade_count,
       current_timestamp AS processed_at
FROM windowed
GROUP BY window_start, symbol
),
staged AS (
    SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price,
           total_volume, trade_count, processed_at,
           max_price - min_price AS price_range,
           CASE WHEN avg_price > 0 THEN coalesce(cast(round(try_cast((max_price - min_price) / avg_price * 100 AS decimal(30,11)), 4) AS double), round((max_price - min_price) / avg_price * 100, 4)) END
               AS price_volatility_pct
    FROM clean_windows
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
