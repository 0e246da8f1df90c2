-- Rows failing the scatter gate, with the first failing check.
SELECT sample_id, fsc_a, ssc_a, event_no, acquired_at,
       CASE WHEN fsc_a IS NULL THEN 'fsc_a_null'
            WHEN fsc_a NOT BETWEEN 1 AND 150000 THEN 'fsc_a_range'
            WHEN ssc_a IS NULL THEN 'ssc_a_null'
            ELSE 'ssc_a_range' END AS reason
FROM measurements
WHERE NOT coalesce(fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000, false)
