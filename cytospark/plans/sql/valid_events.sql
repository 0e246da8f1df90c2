-- Measurement rows whose two scatter channels are non-null and in 1..150000.
SELECT * FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
