-- Benchmark rows whose stored return disagrees with the closes.
WITH b AS (SELECT *, lag(close) OVER (PARTITION BY index_name ORDER BY trade_date, id) AS prev
           FROM (SELECT DISTINCT * FROM benchmark_history)),
r AS (SELECT id, index_name, trade_date, daily_return,
             CASE WHEN prev <> 0 THEN
               CAST(sign(CAST(close * 10000 AS HUGEINT) - CAST(prev * 10000 AS HUGEINT))
                    * ((2 * abs(CAST(close * 10000 AS HUGEINT) - CAST(prev * 10000 AS HUGEINT)) * 1000000
                        + CAST(prev * 10000 AS HUGEINT)) // (2 * CAST(prev * 10000 AS HUGEINT)))
                    AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS recomputed_return
      FROM b WHERE prev IS NOT NULL AND daily_return IS NOT NULL)
SELECT id, index_name, trade_date, daily_return, CAST(recomputed_return AS DECIMAL(16,6)) AS recomputed_return
FROM r WHERE recomputed_return IS NULL OR recomputed_return <> daily_return
