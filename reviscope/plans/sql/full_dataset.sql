-- The flat analysis table: companies, events, accepted metrics and their windows.
WITH
c AS (
    SELECT DISTINCT id, upper(trim(ticker)) AS ticker, nullif(trim(name), '') AS company_name,
           nullif(trim(sector), '') AS sector_t, nullif(trim(exchange), '') AS exchange,
           market_cap_usd
    FROM companies),
ev AS (
    SELECT DISTINCT id, company_id, announcement_date, fiscal_year, fiscal_quarter,
           CASE replace(lower(trim(source_type)), ' ', '_')
             WHEN 'earnings_call' THEN 'earnings_call'
             WHEN 'press_release' THEN 'press_release'
             WHEN '8-k' THEN '8-K'
             WHEN 'investor_day' THEN 'investor_day'
             WHEN 'other' THEN 'other' END AS source_type
    FROM guidance_events),
nm AS {normalize_metrics},
ew AS {event_windows}
SELECT c.ticker, c.company_name,
       CASE WHEN c.sector_t IS NULL THEN NULL
            ELSE (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
                  FROM (SELECT unnest(string_split(c.sector_t, ' ')) AS w)) END AS sector,
       c.exchange, c.market_cap_usd,
       ev.id AS event_id, ev.announcement_date, ev.fiscal_year, ev.fiscal_quarter, ev.source_type,
       nm.id AS metric_id, nm.metric_type, nm.prior_value, nm.new_value, nm.revision_type,
       nm.pct_change, nm.abs_change, nm.unit,
       ew.window_days, ew.stock_return, ew.benchmark_return, ew.abnormal_return,
       ew.is_positive_revision
FROM c
JOIN ev ON ev.company_id = c.id
JOIN nm ON nm.event_id = ev.id
LEFT JOIN ew ON ew.metric_id = nm.id
