-- Accepted messages per subject and record-time second.
WITH samples AS ({decoded_messages})
SELECT subject_id, make_timestamp(epoch_us(ingest_time) // 1000000 * 1000000) AS second,
       count(*) AS messages, count(DISTINCT channel) AS channels, count(voltage) AS samples,
       count(*) / 5888.0 AS share
FROM samples
GROUP BY ALL
