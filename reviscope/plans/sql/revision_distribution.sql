-- Metrics per revision type and share of the typed total.
WITH c AS (
    SELECT revision_type, count(*) AS count FROM {distinct_metrics}
    WHERE revision_type IS NOT NULL GROUP BY revision_type)
SELECT revision_type, count, count / sum(count) OVER () AS share FROM c
