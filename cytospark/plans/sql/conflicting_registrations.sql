-- Samples registered more than once, with their number of distinct versions.
SELECT sample_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (sample_id, study, strain, tissue, treatment, acquired_on, notes, researchers))::BIGINT AS n_versions
FROM experiments GROUP BY sample_id HAVING count(*) >= 2
