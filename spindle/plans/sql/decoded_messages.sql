-- Accepted stream records as samples, one row per distinct (partition, offset).
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") *
    FROM eeg_messages
),
txt AS (
    SELECT partition, "offset", "timestamp" AS ingest_time,
           try(decode(key)) AS k, try(decode(value)) AS v
    FROM recs
    WHERE key IS NOT NULL AND value IS NOT NULL
),
ok AS (
    SELECT * FROM txt
    WHERE k IS NOT NULL AND v IS NOT NULL
      AND json_valid(k) AND json_valid(v)
      AND json_type(k::JSON) = 'OBJECT' AND json_type(v::JSON) = 'OBJECT'
      AND NOT regexp_matches(v, '\bnan\b') AND NOT regexp_matches(k, '\bnan\b')
      AND json_type(k::JSON, '$.subject') = 'VARCHAR'
      AND json_type(k::JSON, '$.ch') = 'VARCHAR'
      AND json_type(v::JSON, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT ingest_time,
       json_extract_string(k, '$.subject') AS subject_id,
       json_extract_string(k, '$.ch') AS channel,
       make_timestamp(CAST(trunc(CAST(json_extract_string(v, '$.timestamp') AS DECIMAL(38, 12)) * 1000000) AS BIGINT)) AS instr_time,
       CASE WHEN json_type(v::JSON, '$.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(CAST(json_extract_string(v, '$.v') AS DOUBLE) AS FLOAT) END AS voltage,
       partition, "offset"
FROM ok
