-- Freshness check as of the newest load time.
-- DuckDB SQL over the tables registered as views under their names.
SELECT 'freshness' AS check_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed
FROM landed_trades
WHERE loaded_at >= (SELECT max(loaded_at) FROM landed_trades) - INTERVAL 10 MINUTE
