-- One row per accepted metric and horizon.
WITH
ev AS (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events),
nm AS {normalize_metrics},
horizons AS (SELECT unnest([0, 1, 3, 5, 20]) AS window_days),
pr AS {pair_returns}
SELECT nm.id AS metric_id, CAST(h.window_days AS INTEGER) AS window_days,
       CAST(CAST(pr.stock_q AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS stock_return,
       CAST(CAST(pr.bench_q AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS benchmark_return,
       CAST(CAST(pr.abnormal_q AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS abnormal_return,
       CAST(NULL AS DECIMAL(10,6)) AS volatility,
       CASE WHEN nm.revision_type IS NULL THEN NULL
            ELSE nm.revision_type IN ('raised', 'initiated') END AS is_positive_revision
FROM nm
JOIN ev ON ev.id = nm.event_id
CROSS JOIN horizons h
LEFT JOIN pr ON pr.company_id = ev.company_id AND pr.announcement_date = ev.announcement_date
            AND pr.window_days = h.window_days
