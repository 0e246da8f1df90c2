-- One row per distinct measurement row.
SELECT DISTINCT * FROM measurements
