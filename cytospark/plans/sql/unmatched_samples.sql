-- Samples measured without an experiment row, or registered but never measured.
SELECT DISTINCT sample_id, 'no_experiment' AS side FROM measurements
WHERE sample_id NOT IN (SELECT sample_id FROM experiments)
UNION ALL
SELECT DISTINCT sample_id, 'no_measurements' AS side FROM experiments
WHERE sample_id NOT IN (SELECT sample_id FROM measurements)
