-- Each forecast that stood, from when it was known until a higher-ranking one was.
WITH l AS (
    SELECT e.company_id, coalesce(e.fiscal_year, year(e.announcement_date))::INTEGER AS fiscal_year,
           e.fiscal_quarter, lower(trim(m.metric_type)) AS metric_type, m.id AS metric_id, e.announcement_date,
           coalesce(m.new_value::DECIMAL(20,4),
                    (((2 * abs(s) + 2) // 4) * sign(s))::DECIMAL(20,0) * 0.0001::DECIMAL(5,4)) AS new_value,
           greatest(e.announcement_date, coalesce(e.created_at::DATE, e.announcement_date)) AS valid_from
    FROM (SELECT DISTINCT id, event_id, metric_type, new_value,
                 ((new_low + new_high) * 10000)::HUGEINT AS s FROM guidance_metrics) m
    JOIN (SELECT DISTINCT id, company_id, announcement_date, fiscal_year, fiscal_quarter, created_at
          FROM guidance_events) e ON e.id = m.event_id
    WHERE e.announcement_date IS NOT NULL AND m.metric_type IS NOT NULL),
t AS (SELECT *, min(valid_from) OVER (
          PARTITION BY company_id, fiscal_year, fiscal_quarter, metric_type ORDER BY announcement_date, metric_id
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM l)
SELECT company_id, fiscal_year, fiscal_quarter, metric_type, metric_id, new_value, valid_from, valid_to
FROM t WHERE valid_to IS NULL OR valid_from < valid_to
