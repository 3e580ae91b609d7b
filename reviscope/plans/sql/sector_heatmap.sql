-- Mean abnormal return by sector and revision type at horizon 1 (0 where no rows).
WITH f AS (SELECT * FROM {full_dataset}
           WHERE window_days = 1 AND sector IS NOT NULL AND revision_type IS NOT NULL)
SELECT sector,
  CASE WHEN count(*) FILTER (WHERE revision_type = 'raised') = 0 THEN 0.0
       ELSE avg(abnormal_return::DOUBLE) FILTER (WHERE revision_type = 'raised') END AS raised,
  CASE WHEN count(*) FILTER (WHERE revision_type = 'lowered') = 0 THEN 0.0
       ELSE avg(abnormal_return::DOUBLE) FILTER (WHERE revision_type = 'lowered') END AS lowered,
  CASE WHEN count(*) FILTER (WHERE revision_type = 'reaffirmed') = 0 THEN 0.0
       ELSE avg(abnormal_return::DOUBLE) FILTER (WHERE revision_type = 'reaffirmed') END AS reaffirmed,
  CASE WHEN count(*) FILTER (WHERE revision_type = 'initiated') = 0 THEN 0.0
       ELSE avg(abnormal_return::DOUBLE) FILTER (WHERE revision_type = 'initiated') END AS initiated,
  CASE WHEN count(*) FILTER (WHERE revision_type = 'withdrawn') = 0 THEN 0.0
       ELSE avg(abnormal_return::DOUBLE) FILTER (WHERE revision_type = 'withdrawn') END AS withdrawn
FROM f GROUP BY sector
