-- Accepted metrics, normalised and rounded to their stored types.
SELECT id, event_id, metric_type_c AS metric_type,
       CAST(prior_r AS DECIMAL(20,4)) AS prior_value,
       CAST(new_r AS DECIMAL(20,4)) AS new_value,
       prior_low, prior_high, new_low, new_high,
       revision_out AS revision_type,
       coalesce(pct_change,
                CAST(CAST(pct_q AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)))
         AS pct_change,
       coalesce(abs_change, CAST(abs_r AS DECIMAL(20,4))) AS abs_change,
       unit
FROM {checked_metrics}
WHERE reject_reason IS NULL
