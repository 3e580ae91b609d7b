-- Metrics rejected because a stored value would overflow, with the first reason.
SELECT id AS metric_id, reject_reason FROM {checked_metrics} WHERE reject_reason IS NOT NULL
