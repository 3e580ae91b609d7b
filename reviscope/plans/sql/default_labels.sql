-- Unit and fiscal year with defaults.
SELECT DISTINCT m.id AS metric_id,
       CASE WHEN trim(m.unit) <> '' THEN trim(m.unit)
            WHEN lower(trim(m.metric_type)) = 'revenue' THEN 'billions'
            WHEN lower(trim(m.metric_type)) = 'eps' THEN 'dollars'
            ELSE 'percent' END AS unit,
       CAST(coalesce(e.fiscal_year, year(e.announcement_date)) AS INTEGER) AS fiscal_year
FROM guidance_metrics m
JOIN (SELECT DISTINCT id, fiscal_year, announcement_date FROM guidance_events) e
  ON e.id = m.event_id
