-- Headline counts and date range of the flat table.
SELECT count(DISTINCT event_id) AS total_events, count(DISTINCT metric_id) AS total_metrics,
       count(DISTINCT ticker) AS total_companies, min(announcement_date) AS first_date,
       max(announcement_date) AS last_date
FROM {full_dataset}
