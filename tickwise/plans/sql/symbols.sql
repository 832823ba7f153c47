-- Distinct raw trade symbols, NULL last.
-- DuckDB SQL over the tables registered as views under their names.
SELECT DISTINCT symbol FROM landed_trades ORDER BY symbol ASC NULLS LAST
