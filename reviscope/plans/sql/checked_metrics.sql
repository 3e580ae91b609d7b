-- Candidate metrics (event present) with filled and derived values and the
-- first reason to reject them.  Percent change is exact integer arithmetic in
-- ten-thousandths, rounded half away from zero.
WITH
ev AS (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events),
m AS (SELECT DISTINCT * FROM guidance_metrics WHERE event_id IN (SELECT id FROM ev)),
filled AS (
    SELECT m.*,
           lower(trim(metric_type)) AS metric_type_c,
           lower(trim(revision_type)) AS revision_type_c,
           coalesce(CAST(prior_value AS DECIMAL(24,5)), (prior_low + prior_high) * 0.5) AS prior_f,
           coalesce(CAST(new_value AS DECIMAL(24,5)), (new_low + new_high) * 0.5) AS new_f
    FROM m),
derived AS (
    SELECT *,
           CASE WHEN prior_f IS NULL OR new_f IS NULL THEN NULL
                WHEN new_f > prior_f * 1.005 THEN 'raised'
                WHEN new_f < prior_f * 0.995 THEN 'lowered'
                ELSE 'reaffirmed' END AS revision_d,
           CAST((new_f - prior_f) * 100000 AS HUGEINT) * 1000000 AS p_num,
           CAST(abs(prior_f) * 100000 AS HUGEINT) AS p_den
    FROM filled),
valued AS (
    SELECT *,
           CASE WHEN p_den <> 0
                THEN sign(p_num) * ((2 * abs(p_num) + p_den) // (2 * p_den)) END AS pct_q,
           round(new_f - prior_f, 4) AS abs_r,
           round(prior_f, 4) AS prior_r,
           round(new_f, 4) AS new_r
    FROM derived),
bad_pairs AS (
    SELECT DISTINCT company_id, announcement_date FROM {pair_returns} WHERE window_overflow)
SELECT v.*,
       coalesce(v.revision_type_c, v.revision_d) AS revision_out,
       CASE
         WHEN v.pct_change IS NULL AND v.pct_q IS NOT NULL AND abs(v.pct_q) >= 10000000000
           THEN 'pct_change_overflow'
         WHEN (v.prior_value IS NULL AND abs(v.prior_r) >= 10000000000000000)
           OR (v.new_value IS NULL AND abs(v.new_r) >= 10000000000000000)
           OR (v.abs_change IS NULL AND abs(v.abs_r) >= 10000000000000000)
           THEN 'value_overflow'
         WHEN b.company_id IS NOT NULL THEN 'window_overflow'
       END AS reject_reason
FROM valued v
JOIN ev e ON e.id = v.event_id
LEFT JOIN bad_pairs b
  ON b.company_id = e.company_id AND b.announcement_date = e.announcement_date
