-- One ten-round fit from 'k5_a' per source tissue, with its cluster report.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, t.tissue, m.ly6c, m.cd11b, m.sca1
    FROM measurements m JOIN (SELECT DISTINCT sample_id, tissue FROM experiments WHERE tissue IS NOT NULL) t USING (sample_id)
    WHERE m.fsc_a BETWEEN 1 AND 150000 AND m.ssc_a BETWEEN 1 AND 150000 AND isfinite(m.ly6c) AND isfinite(m.cd11b) AND isfinite(m.sca1)
),
c0 AS MATERIALIZED (
    SELECT t.tissue, i.cluster_id::INTEGER AS cluster_id, i.ly6c, i.cd11b, i.sca1
    FROM (SELECT DISTINCT tissue FROM points) t, initial_centroids i WHERE i.init_set = 'k5_a'
),
a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c0 c ON c.tissue = p.tissue GROUP BY p.pid
),
c1 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a1 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c1 c ON c.tissue = p.tissue GROUP BY p.pid
),
c2 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a2 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c2 c ON c.tissue = p.tissue GROUP BY p.pid
),
c3 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a3 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c3 c ON c.tissue = p.tissue GROUP BY p.pid
),
c4 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a4 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c4 c ON c.tissue = p.tissue GROUP BY p.pid
),
c5 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a5 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c5 c ON c.tissue = p.tissue GROUP BY p.pid
),
c6 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a6 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c6 c ON c.tissue = p.tissue GROUP BY p.pid
),
c7 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a7 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c7 c ON c.tissue = p.tissue GROUP BY p.pid
),
c8 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a8 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c8 c ON c.tissue = p.tissue GROUP BY p.pid
),
c9 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a9 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c9 c ON c.tissue = p.tissue GROUP BY p.pid
),
c10 AS MATERIALIZED (
    SELECT p.tissue, a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a10 a JOIN points p USING (pid) GROUP BY p.tissue, a.cluster_id
),
final AS MATERIALIZED (
    SELECT p.pid, p.tissue, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p JOIN c10 c ON c.tissue = p.tissue GROUP BY p.pid, p.tissue
)
SELECT s.tissue, s.cluster_id::INTEGER AS cluster_id, s.n_measurements, c.ly6c, c.cd11b, c.sca1
FROM (SELECT tissue, cluster_id, count(*)::BIGINT AS n_measurements FROM final GROUP BY tissue, cluster_id) s
JOIN c10 c USING (tissue, cluster_id)
