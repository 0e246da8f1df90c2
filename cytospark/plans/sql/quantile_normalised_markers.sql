-- Each marker value replaced by the value of the same relative rank among all days' values.
WITH cells AS (
    SELECT row_number() OVER () AS id, sample_id, event_no, acquired_at, acquired_at::DATE AS day, ly6c, cd11b, sca1 FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND well <> 'QC'
), long AS (
    SELECT id, day, unnest(['ly6c', 'cd11b', 'sca1']) AS marker, unnest([ly6c, cd11b, sca1]) AS v FROM cells
), finite AS (
    SELECT *, count(*) OVER (PARTITION BY marker, day ORDER BY v) AS r, count(*) OVER (PARTITION BY marker, day) AS n,
        count(*) OVER (PARTITION BY marker) AS total, row_number() OVER (PARTITION BY marker ORDER BY v) AS place
    FROM long WHERE isfinite(v)
), changed AS (
    SELECT a.id, a.marker, b.v FROM finite a JOIN finite b ON a.marker = b.marker AND b.place = (a.r * a.total + a.n - 1) // a.n
), wide AS (
    SELECT id, max(v) FILTER (marker = 'ly6c') AS a, max(v) FILTER (marker = 'cd11b') AS b, max(v) FILTER (marker = 'sca1') AS c FROM changed GROUP BY id
)
SELECT sample_id, event_no, acquired_at, coalesce(a, ly6c) AS ly6c, coalesce(b, cd11b) AS cd11b, coalesce(c, sca1) AS sca1
FROM cells LEFT JOIN wide USING (id)
