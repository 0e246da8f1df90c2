-- The day-partitioned export read back: valid events with their acquisition day.
SELECT *, acquired_at::DATE AS day FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
