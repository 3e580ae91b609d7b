-- Each metric with its event's company and date.
SELECT DISTINCT m.id AS metric_id, m.event_id, e.company_id, e.announcement_date, m.metric_type
FROM guidance_metrics m JOIN (SELECT DISTINCT id, company_id, announcement_date
                              FROM guidance_events) e ON e.id = m.event_id
