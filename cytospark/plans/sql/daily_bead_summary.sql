-- Daily count and mean clustering markers of the calibration bead events.
SELECT acquired_at::DATE AS day, count(*)::BIGINT AS n_events,
       avg(ly6c) FILTER (WHERE isfinite(ly6c)) AS ly6c,
       avg(cd11b) FILTER (WHERE isfinite(cd11b)) AS cd11b,
       avg(sca1) FILTER (WHERE isfinite(sca1)) AS sca1
FROM measurements
WHERE well = 'QC' AND fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
GROUP BY day
