-- Each company's series of days on which it and SPY have a non-zero close, with percent changes.
SELECT company_id, trade_date, row_number() OVER s AS pos,
       100 * (CAST(c AS DOUBLE) / lag(c) OVER s - 1) AS y, 100 * (CAST(b AS DOUBLE) / lag(b) OVER s - 1) AS x
FROM (SELECT company_id, trade_date, arg_max(close, id) AS c FROM price_history WHERE close <> 0 GROUP BY ALL)
JOIN (SELECT trade_date, arg_max(close, id) AS b FROM benchmark_history
      WHERE index_name = 'SPY' AND close <> 0 GROUP BY ALL) USING (trade_date)
WINDOW s AS (PARTITION BY company_id ORDER BY trade_date)
