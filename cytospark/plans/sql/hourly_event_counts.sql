-- Valid events per sample per hour of acquisition.
SELECT sample_id, date_trunc('hour', acquired_at) AS window_start, count(*)::BIGINT AS n_events
FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
GROUP BY sample_id, window_start
