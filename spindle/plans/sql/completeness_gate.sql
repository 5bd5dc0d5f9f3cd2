-- Whether each window holds at least 3,687 non-null voltages.
WITH w AS ({window_stats})
SELECT subject_id, channel, window_start, window_end, num_datapoints, num_datapoints >= 3687 AS passes
FROM w
