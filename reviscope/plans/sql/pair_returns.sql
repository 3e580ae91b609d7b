-- Returns per distinct (company, announcement date) and horizon, as integers in
-- millionths of a percent, rounded half away from zero.  Rows are numbered over
-- the whole series; the anchor is found with a forward ASOF join on trading days.
WITH
ev AS (SELECT DISTINCT id, company_id, announcement_date FROM guidance_events),
pairs AS (
    SELECT DISTINCT company_id, announcement_date FROM ev
    WHERE announcement_date IS NOT NULL AND company_id IS NOT NULL),
dates AS (SELECT DISTINCT announcement_date FROM pairs),
horizons AS (SELECT unnest([0, 1, 3, 5, 20]) AS window_days),
px AS (
    SELECT company_id, trade_date, id, close,
           row_number() OVER (PARTITION BY company_id ORDER BY trade_date, id) AS rn
    FROM (SELECT DISTINCT id, company_id, trade_date, close FROM price_history)),
px_day AS (SELECT company_id, trade_date, min(rn) AS first_rn FROM px GROUP BY 1, 2),
bx AS (
    SELECT trade_date, id, close, row_number() OVER (ORDER BY trade_date, id) AS rn
    FROM (SELECT DISTINCT id, trade_date, close FROM benchmark_history WHERE index_name = 'SPY')),
bx_day AS (SELECT trade_date, min(rn) AS first_rn FROM bx GROUP BY 1),
s_anchor AS (
    SELECT p.company_id, p.announcement_date, d.first_rn
    FROM pairs p ASOF LEFT JOIN px_day d
      ON p.company_id = d.company_id AND d.trade_date >= p.announcement_date),
b_anchor AS (
    SELECT t.announcement_date, d.first_rn
    FROM dates t ASOF LEFT JOIN bx_day d ON d.trade_date >= t.announcement_date),
stock AS (
    SELECT a.company_id, a.announcement_date, h.window_days, e.trade_date AS end_date,
           CASE WHEN e.close IS NOT NULL AND s.close <> 0
                 AND e.trade_date <= a.announcement_date + CAST(h.window_days + 14 AS INTEGER)
                THEN CAST(s.close * 10000 AS HUGEINT) END AS a1,
           CAST(e.close * 10000 AS HUGEINT) AS e1
    FROM s_anchor a CROSS JOIN horizons h
    LEFT JOIN px s ON s.company_id = a.company_id AND s.rn = a.first_rn
    LEFT JOIN px e ON e.company_id = a.company_id AND e.rn = a.first_rn + h.window_days),
bench AS (
    SELECT a.announcement_date, h.window_days,
           CASE WHEN e.close IS NOT NULL AND s.close <> 0
                THEN CAST(s.close * 10000 AS HUGEINT) END AS a2,
           CAST(e.close * 10000 AS HUGEINT) AS e2
    FROM b_anchor a CROSS JOIN horizons h
    LEFT JOIN bx s ON s.rn = a.first_rn
    LEFT JOIN bx e ON e.rn = a.first_rn + h.window_days),
fractions AS (
    SELECT s.company_id, s.announcement_date, s.window_days, s.end_date,
           (s.e1 - s.a1) * 100000000 AS s_num, s.a1 AS s_den,
           (b.e2 - b.a2) * 100000000 AS b_num, b.a2 AS b_den,
           ((s.e1 - s.a1) * b.a2 - (b.e2 - b.a2) * s.a1) * 100000000 AS x_num,
           s.a1 * b.a2 AS x_den
    FROM stock s LEFT JOIN bench b
      ON s.announcement_date = b.announcement_date AND s.window_days = b.window_days),
rounded AS (
    SELECT company_id, announcement_date, window_days, end_date,
           sign(s_num) * sign(s_den) * ((2 * abs(s_num) + abs(s_den)) // (2 * abs(s_den))) AS stock_q,
           sign(b_num) * sign(b_den) * ((2 * abs(b_num) + abs(b_den)) // (2 * abs(b_den))) AS bench_q,
           sign(x_num) * sign(x_den) * ((2 * abs(x_num) + abs(x_den)) // (2 * abs(x_den))) AS abnormal_q
    FROM fractions)
SELECT *,
       coalesce(abs(stock_q) >= 10000000000, false)
       OR coalesce(abs(bench_q) >= 10000000000, false)
       OR coalesce(abs(abnormal_q) >= 10000000000, false) AS window_overflow
FROM rounded
