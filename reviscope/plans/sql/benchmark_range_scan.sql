SELECT DISTINCT * FROM benchmark_history
WHERE index_name = 'SPY' AND trade_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
