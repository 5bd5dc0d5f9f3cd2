-- Records more than 4 s behind the latest record time seen earlier in their partition.
WITH samples AS ({decoded_messages}),
seen AS (
    SELECT *, max(ingest_time) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM samples
)
SELECT partition, "offset", subject_id, channel, ingest_time,
       (epoch_us(before) - epoch_us(ingest_time)) // 1000 AS lateness_ms
FROM seen
WHERE epoch_us(before) - epoch_us(ingest_time) > 4000000
