WITH studies AS (
    SELECT DISTINCT study, sample_id FROM experiments WHERE study IS NOT NULL
), packed AS (
    SELECT DISTINCT * FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
), per_sample AS (
    SELECT sample_id, count(*) AS n, min(acquired_at) AS first, max(acquired_at) AS last
    FROM packed GROUP BY sample_id
)
SELECT
    study,
    count(s.sample_id) AS n_samples,
    count(*) FILTER (WHERE s.sample_id IS NOT NULL AND n IS NULL) AS n_missing,
    coalesce(sum(n), 0)::BIGINT AS n_events,
    min(first) AS first_acquired,
    max(last) AS last_acquired
FROM studies s LEFT JOIN per_sample p ON s.sample_id = p.sample_id
GROUP BY study
