-- Runs of a series' alert windows whose ends follow one another 4 s apart.
WITH r AS ({result_dedup}),
a AS (SELECT subject_id, channel, ingest_time, abnormality_indicator AS x FROM r
      WHERE NOT isnan(abnormality_indicator) AND abnormality_indicator > 0.2),
g AS (SELECT *, CASE WHEN epoch_us(ingest_time) - epoch_us(lag(ingest_time) OVER w) = 4000000 THEN 0 ELSE 1 END AS st
      FROM a WINDOW w AS (PARTITION BY subject_id, channel ORDER BY ingest_time)),
e AS (SELECT *, sum(st) OVER (PARTITION BY subject_id, channel ORDER BY ingest_time) AS ep FROM g)
SELECT subject_id, channel, min(ingest_time) AS first_end, max(ingest_time) AS last_end,
       CAST(count(*) AS INTEGER) AS windows, max(x) AS peak, arg_max(ingest_time, (x, -epoch_us(ingest_time))) AS peak_end
FROM e
GROUP BY subject_id, channel, ep
