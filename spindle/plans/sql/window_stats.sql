-- Sliding 16 s windows every 4 s on record time, per subject and channel.
WITH samples AS ({decoded_messages}),
spread AS (
    SELECT s.*, (epoch_us(ingest_time) // 4000000 - k) * 4000000 AS ws
    FROM samples s, range(4) t(k)
)
SELECT subject_id, channel, make_timestamp(ws) AS window_start, make_timestamp(ws + 16000000) AS window_end,
       count(*) AS records, count(voltage) AS num_datapoints, max(instr_time) AS instr_time
FROM spread
GROUP BY subject_id, channel, ws
