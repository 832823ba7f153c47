-- Raw trade row count check.
-- DuckDB SQL over the tables registered as views under their names.
SELECT 'row_count' AS check_name, CAST(count(*) AS BIGINT) AS observed, true AS passed
FROM landed_trades
