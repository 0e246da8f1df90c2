-- Cell events outside of ten-second stretches whose median strays from the sample's level.
WITH cells AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, acquired_at) AS stretch FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND well <> 'QC'
), long AS (
    SELECT sample_id, stretch, unnest(['ly6c', 'cd11b', 'sca1']) AS marker, unnest([ly6c, cd11b, sca1]) AS v FROM cells
), medians AS (
    SELECT sample_id, stretch, marker, median(v) AS m FROM long WHERE isfinite(v) GROUP BY ALL
), off AS (
    SELECT *, abs(m - median(m) OVER (PARTITION BY sample_id, marker)) AS d FROM medians
), unsteady AS (
    SELECT sample_id, stretch FROM off QUALIFY d > 5 * median(d) OVER (PARTITION BY sample_id, marker)
)
SELECT * EXCLUDE (stretch) FROM cells WHERE (sample_id, stretch) NOT IN (SELECT (sample_id, stretch) FROM unsteady)
