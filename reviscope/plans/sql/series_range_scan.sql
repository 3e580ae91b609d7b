SELECT DISTINCT * FROM price_history
WHERE company_id = 7 AND trade_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
