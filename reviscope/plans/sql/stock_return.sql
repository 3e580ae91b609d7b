-- Rounded forward stock return per (company, date, horizon).
SELECT company_id, announcement_date, CAST(window_days AS INTEGER) AS window_days, end_date,
       CAST(CAST(stock_q AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS stock_return
FROM {pair_returns}
