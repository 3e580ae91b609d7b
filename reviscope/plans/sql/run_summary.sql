-- Counts of one event-study run.
SELECT (SELECT count(DISTINCT id) FROM guidance_events) AS events,
       (SELECT count(*) FROM {normalize_metrics}) AS metrics,
       (SELECT count(*) FROM {event_windows}) AS windows,
       (SELECT count(*) FROM {rejected_metrics}) AS skipped
