-- One result per subject, channel and window end.
SELECT instr_time, ingest_time, subject_id, channel, abnormality_indicator, num_datapoints
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, channel, ingest_time
        ORDER BY num_datapoints DESC NULLS LAST,
                 CASE WHEN isnan(abnormality_indicator) THEN NULL ELSE abnormality_indicator END DESC NULLS LAST,
                 instr_time DESC,
                 isnan(abnormality_indicator) DESC NULLS LAST) AS rn
    FROM indicator_history
    WHERE ingest_time IS NOT NULL
)
WHERE rn = 1
