-- Instrument-clock span minus record-time span per subject and 5 s of signal.
WITH samples AS ({decoded_messages})
SELECT subject_id, make_timestamp(epoch_us(instr_time) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(instr_time) // 5000000 * 5000000 + 5000000) AS window_end,
       count(*) AS samples,
       ((epoch_us(max(instr_time)) - epoch_us(min(instr_time)))
        - (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time)))) / 1000.0 AS deviation_ms
FROM samples
GROUP BY subject_id, epoch_us(instr_time) // 5000000
