SELECT * FROM {raw_data}
WHERE sector LIKE '%al%' AND revision_type = 'raised' AND window_days = 5 AND abnormal_return > 2
