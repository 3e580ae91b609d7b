-- Windows of one company and horizon that share a day, compared pair by pair.
WITH r AS (SELECT *, end_date <= announcement_date + CAST(window_days + 14 AS INTEGER) AS whole FROM {stock_return}),
o AS (SELECT a.company_id, a.announcement_date, a.window_days, count(*) AS n
      FROM r a JOIN r b ON a.company_id = b.company_id AND a.window_days = b.window_days
       AND a.announcement_date <> b.announcement_date AND a.whole AND b.whole
       AND b.announcement_date <= a.end_date AND a.announcement_date <= b.end_date GROUP BY 1, 2, 3)
SELECT r.company_id, r.announcement_date, r.window_days, r.end_date,
       CASE WHEN r.whole THEN coalesce(o.n, 0) END AS overlapping
FROM r LEFT JOIN o USING (company_id, announcement_date, window_days)
