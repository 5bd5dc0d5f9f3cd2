-- Per subject, channel and minute: counts and statistics of scored indicators.
WITH r AS ({result_dedup}),
f AS (SELECT *, CASE WHEN NOT isnan(abnormality_indicator) THEN CAST(abnormality_indicator AS DOUBLE) END AS x FROM r)
SELECT subject_id, channel, date_trunc('minute', ingest_time) AS minute, count(*) AS results,
       count(x) AS scored, avg(x) AS mean_indicator, min(x) AS min_indicator, max(x) AS max_indicator
FROM f
GROUP BY ALL
