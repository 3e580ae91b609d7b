-- Weekdays without a bar inside each company's range.
WITH s AS (SELECT company_id, min(trade_date) AS a, max(trade_date) AS b
           FROM price_history GROUP BY 1),
spine AS (SELECT company_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS gap_date
          FROM s)
SELECT company_id, gap_date FROM spine
WHERE isodow(gap_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM price_history p
                  WHERE p.company_id = spine.company_id AND p.trade_date = spine.gap_date)
