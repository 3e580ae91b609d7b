-- Record of each company; a streak counts the dates after the last one with another signal.
WITH f AS (SELECT d.*, e.company_id FROM {full_dataset} d
           JOIN (SELECT DISTINCT id, company_id FROM guidance_events) e ON e.id = d.event_id),
s AS (SELECT company_id, announcement_date AS day,
             CASE WHEN bool_or(revision_type = 'raised') AND bool_or(revision_type = 'lowered') THEN 'mixed'
                  WHEN bool_or(revision_type = 'raised') THEN 'raised'
                  WHEN bool_or(revision_type = 'lowered') THEN 'lowered' ELSE 'neither' END AS signal
      FROM f WHERE announcement_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT company_id, max(day) AS last_day, arg_max(signal, day) AS last_signal FROM s GROUP BY 1),
o AS (SELECT s.company_id, max(day) AS other FROM s JOIN l USING (company_id) WHERE signal <> last_signal GROUP BY 1),
k AS (SELECT s.company_id, count(*) AS streak FROM s LEFT JOIN o USING (company_id)
      WHERE other IS NULL OR day > other GROUP BY 1)
SELECT f.company_id, any_value(ticker) AS ticker, any_value(company_name) AS company_name,
       count(DISTINCT event_id) AS events, count(DISTINCT metric_id) AS metrics,
       count(DISTINCT metric_id) FILTER (revision_type = 'raised') AS raised,
       count(DISTINCT metric_id) FILTER (revision_type = 'lowered') AS lowered,
       avg(abnormal_return::DOUBLE) FILTER (window_days = 1) AS avg_day1_abnormal,
       any_value(last_day) AS last_announcement, any_value(last_signal) AS last_signal,
       coalesce(any_value(streak), 0) AS streak
FROM f LEFT JOIN l USING (company_id) LEFT JOIN k USING (company_id) GROUP BY f.company_id
