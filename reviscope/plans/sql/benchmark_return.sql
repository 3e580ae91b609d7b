-- Rounded forward SPY return per (date, horizon).
SELECT DISTINCT announcement_date, CAST(window_days AS INTEGER) AS window_days,
       CAST(CAST(bench_q AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS benchmark_return
FROM {pair_returns}
