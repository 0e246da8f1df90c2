-- Markers minus (the latest bead level up to the day - the mean of all beads).
WITH valid AS (
    SELECT *, acquired_at::DATE AS day FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
), base AS (
    SELECT avg(CASE WHEN isfinite(ly6c) THEN ly6c END) AS ly6c, avg(CASE WHEN isfinite(cd11b) THEN cd11b END) AS cd11b, avg(CASE WHEN isfinite(sca1) THEN sca1 END) AS sca1 FROM valid WHERE well = 'QC'
), levels AS (
    SELECT day, avg(CASE WHEN isfinite(ly6c) THEN ly6c END) AS ly6c, avg(CASE WHEN isfinite(cd11b) THEN cd11b END) AS cd11b, avg(CASE WHEN isfinite(sca1) THEN sca1 END) AS sca1 FROM valid WHERE well = 'QC' GROUP BY day
), shifts AS (
    SELECT d.day, coalesce((SELECT arg_max(ly6c, day) FROM levels l WHERE l.day <= d.day AND ly6c IS NOT NULL),
                    (SELECT arg_min(ly6c, day) FROM levels WHERE ly6c IS NOT NULL)) - (SELECT ly6c FROM base) AS ly6c,
           coalesce((SELECT arg_max(cd11b, day) FROM levels l WHERE l.day <= d.day AND cd11b IS NOT NULL),
                    (SELECT arg_min(cd11b, day) FROM levels WHERE cd11b IS NOT NULL)) - (SELECT cd11b FROM base) AS cd11b,
           coalesce((SELECT arg_max(sca1, day) FROM levels l WHERE l.day <= d.day AND sca1 IS NOT NULL),
                    (SELECT arg_min(sca1, day) FROM levels WHERE sca1 IS NOT NULL)) - (SELECT sca1 FROM base) AS sca1
    FROM (SELECT DISTINCT day FROM valid) d
)
SELECT sample_id, event_no, acquired_at, CASE WHEN isfinite(v.ly6c) THEN v.ly6c - coalesce(s.ly6c, 0) ELSE v.ly6c END AS ly6c, CASE WHEN isfinite(v.cd11b) THEN v.cd11b - coalesce(s.cd11b, 0) ELSE v.cd11b END AS cd11b, CASE WHEN isfinite(v.sca1) THEN v.sca1 - coalesce(s.sca1, 0) ELSE v.sca1 END AS sca1
FROM valid v JOIN shifts s USING (day)
WHERE well IS DISTINCT FROM 'QC'
