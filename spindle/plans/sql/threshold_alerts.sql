-- Deduplicated results strictly above the 0.2 threshold.
WITH r AS ({result_dedup})
SELECT * FROM r WHERE NOT isnan(abnormality_indicator) AND abnormality_indicator > 0.2
