-- Presence, time span and coverage of every subject and channel series.
WITH samples AS ({decoded_messages})
SELECT subject_id, channel, count(*) AS records, count(voltage) AS samples,
       min(instr_time) AS first_instr, max(instr_time) AS last_instr,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest,
       count(voltage) / (256.0 * (epoch_us(max(instr_time)) - epoch_us(min(instr_time))) / 1e6 + 1) AS coverage
FROM samples
GROUP BY subject_id, channel
