WITH m AS (SELECT id, event_id, revision_type FROM {normalize_metrics}),
events AS (
    SELECT event_id, min(id) AS metric_id,
           CASE WHEN bool_or(revision_type = 'raised') AND bool_or(revision_type = 'lowered') THEN 'mixed'
                WHEN bool_or(revision_type = 'raised') THEN 'raised'
                WHEN bool_or(revision_type = 'lowered') THEN 'lowered' ELSE 'neither' END AS signal
    FROM m GROUP BY event_id),
rows AS (
    SELECT e.signal, w.window_days, CAST(w.abnormal_return AS DOUBLE) AS x
    FROM events e JOIN {event_windows} w USING (metric_id))
SELECT signal, window_days, count(*) AS events, count(x) AS n, avg(x) AS avg_abnormal,
       stddev_samp(x) AS std,
       CASE WHEN count(x) > 1 AND min(x) <> max(x)
            THEN avg(x) / (stddev_samp(x) / sqrt(count(x))) END AS t_value,
       avg(CASE WHEN x > 0 THEN 1.0 WHEN x IS NOT NULL THEN 0.0 END) AS share_positive
FROM rows GROUP BY signal, window_days
