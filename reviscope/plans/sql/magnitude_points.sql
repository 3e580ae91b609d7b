-- Revenue revisions at horizon 1 with both size and reaction present.
SELECT metric_id, ticker, revision_type, pct_change::DOUBLE AS pct_change,
       abnormal_return::DOUBLE AS abnormal_return
FROM {full_dataset}
WHERE metric_type = 'revenue' AND window_days = 1
  AND pct_change IS NOT NULL AND abnormal_return IS NOT NULL
