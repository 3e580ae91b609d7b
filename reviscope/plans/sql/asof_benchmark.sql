-- First SPY row on or after each announcement date.
WITH dates AS (SELECT DISTINCT announcement_date FROM guidance_events
               WHERE announcement_date IS NOT NULL),
d AS (SELECT trade_date, min(id) AS first_id FROM benchmark_history
      WHERE index_name = 'SPY' GROUP BY 1)
SELECT t.announcement_date, d.first_id AS bench_id, d.trade_date AS bench_date,
       (SELECT any_value(close) FROM benchmark_history x WHERE x.id = d.first_id) AS bench_close
FROM dates t ASOF LEFT JOIN d ON d.trade_date >= t.announcement_date
