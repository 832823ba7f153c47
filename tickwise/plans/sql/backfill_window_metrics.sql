-- Sliding window metrics of the whole raw trade history (processed_at left out).
-- DuckDB SQL over the tables registered as views under their names.
WITH raw AS (SELECT *, price * size AS trade_value FROM landed_trades),
slots AS (
    SELECT *, to_timestamp((epoch_us(timestamp) // 30000000) * 30) AS slot
    FROM raw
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
       CAST(count(*) AS BIGINT) AS trade_count
FROM windowed
GROUP BY window_start, symbol
