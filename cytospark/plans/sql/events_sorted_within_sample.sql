-- Valid events laid out by sample, then event number and acquisition time.
SELECT sample_id, event_no, acquired_at, fsc_a, ssc_a FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
ORDER BY sample_id, event_no, acquired_at
