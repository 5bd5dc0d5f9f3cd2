-- The most recent deduplicated result of every subject and channel.
WITH r AS ({result_dedup})
SELECT instr_time, ingest_time, subject_id, channel, abnormality_indicator, num_datapoints
FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, channel ORDER BY ingest_time DESC) AS rn FROM r)
WHERE rn = 1
