-- Raw trades behind the watermark of load batches at least two 30-second intervals earlier.
-- DuckDB SQL over the tables registered as views under their names.
WITH batches AS (
    SELECT epoch_us(loaded_at) // 30000000 AS batch, max(timestamp) AS latest FROM landed_trades GROUP BY 1
),
marks AS (
    SELECT batch, max(latest) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 30 SECOND AS watermark
    FROM batches
)
SELECT t.symbol, t.price, t.size, t.timestamp, t.loaded_at, m.watermark
FROM landed_trades t JOIN marks m ON epoch_us(t.loaded_at) // 30000000 = m.batch
WHERE t.timestamp IS NOT NULL
  AND m.watermark >= to_timestamp((epoch_us(t.timestamp) // 30000000) * 30) + INTERVAL 1 MINUTE
