-- Metrics per month and revision type.
SELECT strftime(announcement_date, '%Y-%m') AS month, revision_type, count(*) AS count
FROM {distinct_metrics}
WHERE revision_type IS NOT NULL AND announcement_date IS NOT NULL
GROUP BY 1, 2
