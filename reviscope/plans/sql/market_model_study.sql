WITH days AS (SELECT * FROM {aligned_days}),
pairs AS (SELECT DISTINCT company_id, announcement_date FROM guidance_events WHERE announcement_date IS NOT NULL),
day0 AS (
    SELECT p.*, (SELECT min(pos) FROM days d WHERE d.company_id = p.company_id AND d.trade_date >= p.announcement_date)
           AS p0
    FROM pairs p),
lines AS (
    SELECT a.company_id, a.announcement_date, p0, count(y) AS n_estimation,
           CASE WHEN count(y) >= 60 AND min(x) <> max(x) THEN regr_slope(y, x) END AS beta,
           CASE WHEN count(y) >= 60 AND min(x) <> max(x) THEN regr_intercept(y, x) END AS alpha,
           CASE WHEN count(y) >= 60 AND min(x) <> max(x)
                THEN sqrt(greatest(regr_syy(y, x) - regr_sxy(y, x) * regr_slope(y, x), 0) / (count(y) - 2)) END
             AS residual_std
    FROM day0 a LEFT JOIN days d ON d.company_id = a.company_id AND d.pos BETWEEN p0 - 120 AND p0 - 11
    GROUP BY ALL),
rest AS (
    SELECT l.*, w, d.trade_date, d.pos, d.y - alpha - beta * d.x AS unexplained
    FROM lines l CROSS JOIN (SELECT unnest([0, 1, 3, 5, 20]) AS w)
    LEFT JOIN days d ON d.company_id = l.company_id AND d.pos BETWEEN p0 AND p0 + w)
SELECT company_id, announcement_date, w AS window_days, n_estimation, alpha, beta, residual_std,
       CASE WHEN max(trade_date) FILTER (pos = p0 + w) <= announcement_date + w + 14
            THEN sum(unexplained) END AS cumulative_abnormal
FROM rest GROUP BY company_id, announcement_date, p0, w, n_estimation, alpha, beta, residual_std
