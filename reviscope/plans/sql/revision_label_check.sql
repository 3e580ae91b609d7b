-- Values in half ten-thousandths, so that all comparisons are between whole numbers.
WITH v AS (
    SELECT id AS metric_id, lower(trim(revision_type)) AS revision_type, pct_change, abs_change,
           coalesce((prior_value * 10000)::HUGEINT * 2, ((prior_low + prior_high) * 10000)::HUGEINT) AS p,
           coalesce((new_value * 10000)::HUGEINT * 2, ((new_low + new_high) * 10000)::HUGEINT) AS n
    FROM (SELECT DISTINCT * FROM guidance_metrics)),
x AS (
    SELECT *, CASE WHEN 200 * (n - p) > abs(p) THEN 'raised' WHEN 200 * (n - p) < -abs(p) THEN 'lowered'
                   ELSE 'reaffirmed' END AS expected_type,
           CASE WHEN p <> 0 THEN (sign(n - p) * ((2000000 * abs(n - p) + abs(p)) // (2 * abs(p))))::DECIMAL(26,0)
                                 * 0.0001::DECIMAL(5,4) END AS expected_pct,
           (sign(n - p) * ((abs(n - p) + 1) // 2))::DECIMAL(18,0) * 0.0001::DECIMAL(5,4) AS expected_abs
    FROM v WHERE p IS NOT NULL AND n IS NOT NULL)
SELECT metric_id, revision_type, expected_type, pct_change, expected_pct, abs_change, expected_abs
FROM x WHERE revision_type <> expected_type OR pct_change <> expected_pct OR abs_change <> expected_abs
