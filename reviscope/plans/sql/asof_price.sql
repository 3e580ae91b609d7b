-- First price bar on or after each (company, announcement date).
WITH pairs AS (SELECT DISTINCT company_id, announcement_date FROM guidance_events
               WHERE announcement_date IS NOT NULL),
d AS (SELECT company_id, trade_date, min(id) AS first_id FROM
      (SELECT DISTINCT id, company_id, trade_date FROM price_history) GROUP BY 1, 2)
SELECT p.company_id, p.announcement_date, d.first_id AS anchor_id, d.trade_date AS anchor_date,
       (SELECT any_value(close) FROM price_history x WHERE x.id = d.first_id) AS anchor_close
FROM pairs p ASOF LEFT JOIN d ON d.company_id = p.company_id AND d.trade_date >= p.announcement_date
