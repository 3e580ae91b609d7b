WITH days AS (SELECT * FROM {aligned_days}),
m AS (
    SELECT n.id, n.revision_type, e.company_id, e.announcement_date
    FROM {normalize_metrics} n JOIN (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events) e
      ON e.id = n.event_id
    WHERE n.revision_type IS NOT NULL AND announcement_date IS NOT NULL),
day0 AS (
    SELECT m.*, arg_min(d.pos, d.trade_date) AS p0
    FROM m JOIN days d ON d.company_id = m.company_id
     AND d.trade_date BETWEEN announcement_date AND announcement_date + 14
    GROUP BY ALL),
means AS (
    SELECT revision_type, CAST(d.pos - p0 AS INTEGER) AS day, count(*) AS n, avg(y - x) AS avg_abnormal
    FROM day0 a JOIN days d ON d.company_id = a.company_id AND d.pos BETWEEN p0 - 10 AND p0 + 20
    WHERE y IS NOT NULL
    GROUP BY ALL)
SELECT *, sum(avg_abnormal) OVER (PARTITION BY revision_type ORDER BY day) AS cumulative FROM means
