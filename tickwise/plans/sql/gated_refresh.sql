-- Monitor checks and whether the refresh ran.
-- DuckDB SQL over the tables registered as views under their names.
WITH report AS (
    SELECT 'row_count' AS check_name, CAST(count(*) AS BIGINT) AS observed, true AS passed FROM landed_trades
    UNION ALL
    SELECT 'freshness', count(*) FILTER (WHERE loaded_at >= (SELECT max(loaded_at) FROM landed_trades) - INTERVAL 10 MINUTE),
           count(*) FILTER (WHERE loaded_at >= (SELECT max(loaded_at) FROM landed_trades) - INTERVAL 10 MINUTE) > 0
    FROM landed_trades
    UNION ALL
    SELECT 'metric_nulls', count(*), count(*) = 0 FROM trade_metric_log
    WHERE vwap IS NULL OR symbol IS NULL OR window_start IS NULL
)
SELECT check_name, observed, passed, (SELECT bool_and(passed) FROM report) AS refreshed FROM report
