WITH days AS (
    SELECT *, lead(trade_date) OVER s AS next_date, lead(x) OVER s AS next_x, lead(y) OVER s AS next_y
    FROM {aligned_days} WINDOW s AS (PARTITION BY company_id ORDER BY trade_date)),
filed AS (SELECT DISTINCT id AS event_id, company_id, filing_timestamp AS filed_at FROM guidance_events),
base AS (
    SELECT f.event_id, max_by(d, d.trade_date) AS d
    FROM filed f JOIN days d ON d.company_id = f.company_id AND d.trade_date + INTERVAL 16 HOURS <= f.filed_at
    GROUP BY f.event_id),
near AS (
    SELECT event_id, d FROM base JOIN filed USING (event_id)
    WHERE d.next_date IS NOT NULL AND CAST(filed_at AS DATE) - d.trade_date <= 14 AND d.next_date - CAST(filed_at AS DATE) <= 14)
SELECT f.event_id, f.company_id, d.trade_date AS base_date, d.next_date AS end_date, d.next_y AS stock_return,
       d.next_x AS benchmark_return, d.next_y - d.next_x AS abnormal_return
FROM filed f LEFT JOIN near USING (event_id)
