-- Too short, failed and overfull result windows per subject and channel.
WITH r AS ({result_dedup})
SELECT subject_id, channel, count(*) AS windows,
       count(*) FILTER (WHERE abnormality_indicator IS NULL) AS gated,
       count(*) FILTER (WHERE isnan(abnormality_indicator)) AS failed,
       count(*) FILTER (WHERE num_datapoints > 4096) AS overfull,
       (count(*) - count(*) FILTER (WHERE abnormality_indicator IS NULL)
                 - count(*) FILTER (WHERE isnan(abnormality_indicator))) / count(*) AS scored_share
FROM r
GROUP BY ALL
