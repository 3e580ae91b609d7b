-- Headline figures.
SELECT count(DISTINCT event_id) AS total_events, count(DISTINCT ticker) AS companies,
       CASE WHEN count(DISTINCT metric_id) = 0 THEN 0.0
            ELSE 100.0 * count(DISTINCT CASE WHEN revision_type = 'raised' THEN metric_id END)
                 / count(DISTINCT metric_id) END AS pct_raised,
       avg(CASE WHEN window_days = 1 THEN abnormal_return::DOUBLE END) AS avg_day1_abnormal
FROM {full_dataset}
