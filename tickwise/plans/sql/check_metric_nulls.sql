-- Raw metric rows lacking a VWAP, symbol or window start.
-- DuckDB SQL over the tables registered as views under their names.
SELECT 'metric_nulls' AS check_name, CAST(count(*) AS BIGINT) AS observed, count(*) = 0 AS passed
FROM trade_metric_log
WHERE vwap IS NULL OR symbol IS NULL OR window_start IS NULL
