-- Company days with two or more distinct bars.
SELECT company_id, trade_date, count(*) AS n_rows, min(close) AS min_close,
       max(close) AS max_close, min(id) AS first_id, max(id) AS last_id
FROM (SELECT DISTINCT id, company_id, trade_date, close FROM price_history)
GROUP BY 1, 2 HAVING count(*) > 1
