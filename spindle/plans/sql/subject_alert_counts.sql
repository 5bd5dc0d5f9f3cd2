-- Daily results, scored results, alerts and alerting channels per subject.
WITH r AS ({result_dedup}),
f AS (SELECT *, abnormality_indicator IS NOT NULL AND NOT isnan(abnormality_indicator) AS scored,
             coalesce(NOT isnan(abnormality_indicator) AND abnormality_indicator > 0.2, false) AS alert
      FROM r)
SELECT subject_id, CAST(ingest_time AS DATE) AS day, count(*) AS results,
       count(*) FILTER (WHERE scored) AS scored, count(*) FILTER (WHERE alert) AS alerts,
       count(DISTINCT channel) FILTER (WHERE alert) AS alert_channels,
       min(ingest_time) FILTER (WHERE alert) AS first_alert
FROM f
GROUP BY ALL
