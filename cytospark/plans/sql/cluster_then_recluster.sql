-- Cluster, trim each cluster against its own final centroid, cluster again from 'k5_a'.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
),
c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_a'
),
fa1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, c0 c GROUP BY p.pid
),
fc1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc1 c GROUP BY p.pid
),
fc2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc2 c GROUP BY p.pid
),
fc3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc3 c GROUP BY p.pid
),
fc4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc4 c GROUP BY p.pid
),
fc5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc5 c GROUP BY p.pid
),
fc6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc6 c GROUP BY p.pid
),
fc7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc7 c GROUP BY p.pid
),
fc8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc8 c GROUP BY p.pid
),
fc9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
fa10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc9 c GROUP BY p.pid
),
fc10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM fa10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
first AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, fc10 c GROUP BY p.pid
),
scored AS MATERIALIZED (
    SELECT l.cluster_id, p.ly6c, p.cd11b, p.sca1, sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS residual
    FROM first l JOIN points p USING (pid) JOIN fc10 c ON c.cluster_id = l.cluster_id
),
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY residual, ly6c, cd11b, sca1) AS rn,
           ceil(0.9::DOUBLE * count(*) OVER (PARTITION BY cluster_id)) AS need
    FROM scored
),
kept AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM ranked WHERE rn <= need
),
sa1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c0 c GROUP BY p.pid
),
sc1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa1 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc1 c GROUP BY p.pid
),
sc2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa2 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc2 c GROUP BY p.pid
),
sc3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa3 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc3 c GROUP BY p.pid
),
sc4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa4 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc4 c GROUP BY p.pid
),
sc5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa5 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc5 c GROUP BY p.pid
),
sc6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa6 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc6 c GROUP BY p.pid
),
sc7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa7 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc7 c GROUP BY p.pid
),
sc8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa8 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc8 c GROUP BY p.pid
),
sc9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa9 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
sa10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc9 c GROUP BY p.pid
),
sc10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM sa10 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, sc10 c GROUP BY p.pid
)
SELECT s.cluster_id::INTEGER AS cluster_id, s.n_measurements, c.ly6c, c.cd11b, c.sca1
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM final GROUP BY cluster_id) s
JOIN sc10 c USING (cluster_id)
ORDER BY s.cluster_id
