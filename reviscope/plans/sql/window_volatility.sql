-- Deviation of the row-to-row changes of close in each window.
WITH px AS (
    SELECT company_id, trade_date, close::DOUBLE AS close,
           row_number() OVER (PARTITION BY company_id ORDER BY trade_date, id) AS rn,
           lag(close::DOUBLE) OVER (PARTITION BY company_id ORDER BY trade_date, id) AS before
    FROM (SELECT DISTINCT id, company_id, trade_date, close FROM price_history)),
days AS (SELECT company_id, trade_date, min(rn) AS rn FROM px GROUP BY 1, 2),
pairs AS (SELECT DISTINCT company_id, announcement_date FROM guidance_events WHERE announcement_date IS NOT NULL),
anchors AS (SELECT p.*, d.rn FROM pairs p ASOF JOIN days d
            ON p.company_id = d.company_id AND d.trade_date >= p.announcement_date),
swings AS (
    SELECT a.company_id, a.announcement_date, w.window_days, stddev_samp(100 * (px.close - before) / before) AS s,
           count(*) FILTER (before <> 0) AS n
    FROM anchors a CROSS JOIN (SELECT unnest([3, 5, 20]) AS window_days) w
    JOIN px ON px.company_id = a.company_id AND px.rn BETWEEN a.rn + 1 AND a.rn + w.window_days GROUP BY 1, 2, 3)
SELECT v.metric_id, v.window_days,
       CASE WHEN v.stock_return IS NOT NULL AND s.n = v.window_days AND s.s < 9999.9999995
            THEN round(s.s, 6) END AS volatility
FROM {event_windows} v JOIN (SELECT DISTINCT id, event_id FROM guidance_metrics) m ON m.id = v.metric_id
JOIN (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events) e ON e.id = m.event_id
LEFT JOIN swings s ON s.company_id = e.company_id AND s.announcement_date = e.announcement_date
                  AND s.window_days = v.window_days
