-- Squared error after ten rounds from starting sets 'k5_a', 'k8' and 'k12'.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
),
k5_a_c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_a'
),
k5_a_a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c0 c GROUP BY p.pid
),
k5_a_c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c1 c GROUP BY p.pid
),
k5_a_c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c2 c GROUP BY p.pid
),
k5_a_c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c3 c GROUP BY p.pid
),
k5_a_c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c4 c GROUP BY p.pid
),
k5_a_c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c5 c GROUP BY p.pid
),
k5_a_c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c6 c GROUP BY p.pid
),
k5_a_c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c7 c GROUP BY p.pid
),
k5_a_c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c8 c GROUP BY p.pid
),
k5_a_c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c9 c GROUP BY p.pid
),
k5_a_c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_a_a10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_a_final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_a_c10 c GROUP BY p.pid
),
k5_a_cost AS MATERIALIZED (
    SELECT sum((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS sse
    FROM k5_a_final l JOIN points p USING (pid) JOIN k5_a_c10 c ON c.cluster_id = l.cluster_id
),
k8_c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k8'
),
k8_a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c0 c GROUP BY p.pid
),
k8_c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c1 c GROUP BY p.pid
),
k8_c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c2 c GROUP BY p.pid
),
k8_c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c3 c GROUP BY p.pid
),
k8_c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c4 c GROUP BY p.pid
),
k8_c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c5 c GROUP BY p.pid
),
k8_c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c6 c GROUP BY p.pid
),
k8_c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c7 c GROUP BY p.pid
),
k8_c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c8 c GROUP BY p.pid
),
k8_c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c9 c GROUP BY p.pid
),
k8_c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k8_a10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k8_final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k8_c10 c GROUP BY p.pid
),
k8_cost AS MATERIALIZED (
    SELECT sum((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS sse
    FROM k8_final l JOIN points p USING (pid) JOIN k8_c10 c ON c.cluster_id = l.cluster_id
),
k12_c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k12'
),
k12_a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c0 c GROUP BY p.pid
),
k12_c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c1 c GROUP BY p.pid
),
k12_c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c2 c GROUP BY p.pid
),
k12_c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c3 c GROUP BY p.pid
),
k12_c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c4 c GROUP BY p.pid
),
k12_c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c5 c GROUP BY p.pid
),
k12_c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c6 c GROUP BY p.pid
),
k12_c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c7 c GROUP BY p.pid
),
k12_c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c8 c GROUP BY p.pid
),
k12_c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c9 c GROUP BY p.pid
),
k12_c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k12_a10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k12_final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k12_c10 c GROUP BY p.pid
),
k12_cost AS MATERIALIZED (
    SELECT sum((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS sse
    FROM k12_final l JOIN points p USING (pid) JOIN k12_c10 c ON c.cluster_id = l.cluster_id
)
SELECT 'k5_a' AS init_set, (SELECT count(*) FROM k5_a_c10)::INTEGER AS n_centroids, coalesce((SELECT sse FROM k5_a_cost), 0.0) AS sse
UNION ALL
SELECT 'k8' AS init_set, (SELECT count(*) FROM k8_c10)::INTEGER AS n_centroids, coalesce((SELECT sse FROM k8_cost), 0.0) AS sse
UNION ALL
SELECT 'k12' AS init_set, (SELECT count(*) FROM k12_c10)::INTEGER AS n_centroids, coalesce((SELECT sse FROM k12_cost), 0.0) AS sse
