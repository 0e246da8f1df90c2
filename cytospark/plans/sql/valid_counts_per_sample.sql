-- Valid events per sample.
SELECT sample_id, count(*)::BIGINT AS n_measurements
FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
GROUP BY sample_id
