-- Ten k-means rounds from starting set 'k5_a', then size and final centroid per cluster.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
),
c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_a'
),
a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c0 c GROUP BY p.pid
),
c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c1 c GROUP BY p.pid
),
c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c2 c GROUP BY p.pid
),
c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c3 c GROUP BY p.pid
),
c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c4 c GROUP BY p.pid
),
c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c5 c GROUP BY p.pid
),
c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c6 c GROUP BY p.pid
),
c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c7 c GROUP BY p.pid
),
c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c8 c GROUP BY p.pid
),
c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c9 c GROUP BY p.pid
),
c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c10 c GROUP BY p.pid
)
SELECT s.cluster_id::INTEGER AS cluster_id, s.n_measurements, c.ly6c, c.cd11b, c.sca1
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM final GROUP BY cluster_id) s
JOIN c10 c USING (cluster_id)
ORDER BY s.cluster_id
