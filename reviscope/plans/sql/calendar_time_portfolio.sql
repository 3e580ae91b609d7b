WITH days AS (
    SELECT company_id, trade_date, row_number() OVER s AS pos, 100 * (CAST(c AS DOUBLE) / lag(c) OVER s - 1) AS y
    FROM (SELECT company_id, trade_date, arg_max(close, id) AS c FROM price_history WHERE close <> 0 GROUP BY ALL)
    WINDOW s AS (PARTITION BY company_id ORDER BY trade_date)),
signals AS (
    SELECT company_id, announcement_date, coalesce(bool_or(revision_type = 'raised'), false) AS up,
           coalesce(bool_or(revision_type = 'lowered'), false) AS down
    FROM {normalize_metrics} n JOIN (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events) e
      ON e.id = n.event_id
    GROUP BY ALL HAVING up <> down),
day0 AS (
    SELECT s.company_id, s.announcement_date, up, arg_min(d.pos, d.trade_date) AS p0
    FROM signals s JOIN days d ON d.company_id = s.company_id
     AND d.trade_date BETWEEN announcement_date AND announcement_date + 14
    GROUP BY ALL),
held AS (
    SELECT DISTINCT d.company_id, d.trade_date, y, up
    FROM day0 a JOIN days d ON d.company_id = a.company_id AND d.pos BETWEEN p0 + 2 AND p0 + 21)
SELECT trade_date, count(*) FILTER (up) AS raised_companies, count(*) FILTER (NOT up) AS lowered_companies,
       avg(y) FILTER (up) AS raised_return, avg(y) FILTER (NOT up) AS lowered_return,
       raised_return - lowered_return AS spread
FROM held GROUP BY trade_date
