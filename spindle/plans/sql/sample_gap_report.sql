-- Stretches of instrument time with two or more samples missing.
WITH samples AS ({decoded_messages}),
t AS (SELECT DISTINCT subject_id, channel, instr_time FROM samples WHERE voltage IS NOT NULL),
p AS (SELECT *, lag(instr_time) OVER (PARTITION BY subject_id, channel ORDER BY instr_time) AS prev FROM t)
SELECT subject_id, channel, prev AS gap_start, instr_time AS gap_end,
       CAST(round((epoch_us(instr_time) - epoch_us(prev)) / 3906.25) - 1 AS BIGINT) AS missing
FROM p
WHERE epoch_us(instr_time) - epoch_us(prev) > 8000
