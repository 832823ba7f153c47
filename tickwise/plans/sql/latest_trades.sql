-- The newest raw trade of every symbol.
-- DuckDB SQL over the tables registered as views under their names.
SELECT symbol, price AS latest_price, timestamp AS latest_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, price DESC NULLS LAST) AS rn
      FROM landed_trades)
WHERE rn = 1
ORDER BY symbol ASC NULLS LAST
