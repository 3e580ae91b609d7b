-- Sector and metric-type choices with labels.
SELECT DISTINCT 'sector' AS kind, sector AS value, sector AS label
FROM {full_dataset} WHERE sector IS NOT NULL
UNION ALL
SELECT kind, value,
       (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
        FROM (SELECT unnest(string_split(replace(value, '_', ' '), ' ')) AS w)) AS label
FROM (SELECT DISTINCT 'metric_type' AS kind, metric_type AS value
      FROM {full_dataset} WHERE metric_type IS NOT NULL)
