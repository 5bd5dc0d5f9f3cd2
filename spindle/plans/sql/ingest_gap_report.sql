-- Stretches in which a subject's stream delivered nothing for over a second.
WITH samples AS ({decoded_messages}),
t AS (SELECT DISTINCT subject_id, ingest_time FROM samples),
p AS (SELECT *, lag(ingest_time) OVER (PARTITION BY subject_id ORDER BY ingest_time) AS prev FROM t)
SELECT subject_id, prev AS gap_start, ingest_time AS gap_end,
       (epoch_us(ingest_time) - epoch_us(prev)) // 1000 AS gap_ms
FROM p
WHERE epoch_us(ingest_time) - epoch_us(prev) > 1000000
