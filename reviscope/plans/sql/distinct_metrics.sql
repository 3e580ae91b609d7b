-- One row per metric of the flat table.
SELECT DISTINCT metric_id, event_id, ticker, sector, announcement_date, metric_type,
       revision_type, pct_change
FROM {full_dataset}
