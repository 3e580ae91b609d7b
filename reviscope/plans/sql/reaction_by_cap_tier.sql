-- Mean abnormal return per capitalisation tier at horizon 1.
WITH t AS (
    SELECT *, CASE WHEN market_cap_usd IS NULL OR market_cap_usd < 2000000000 THEN 1
                   WHEN market_cap_usd <= 10000000000 THEN 2
                   WHEN market_cap_usd <= 200000000000 THEN 3 ELSE 4 END AS tier_order
    FROM {full_dataset} WHERE window_days = 1)
SELECT CASE tier_order WHEN 1 THEN 'Small-cap (<$2B)' WHEN 2 THEN 'Mid-cap ($2-10B)'
                       WHEN 3 THEN 'Large-cap ($10-200B)' ELSE 'Mega-cap (>$200B)' END AS cap_tier,
       tier_order, avg(abnormal_return::DOUBLE) AS mean, count(abnormal_return) AS count
FROM t GROUP BY tier_order
