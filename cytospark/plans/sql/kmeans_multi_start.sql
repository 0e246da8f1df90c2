-- Cluster report of the better of two ten-round fits ('k5_a' on a tie).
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
k5_b_c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_b'
),
k5_b_a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c0 c GROUP BY p.pid
),
k5_b_c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a1 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c1 c GROUP BY p.pid
),
k5_b_c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a2 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c2 c GROUP BY p.pid
),
k5_b_c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a3 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c3 c GROUP BY p.pid
),
k5_b_c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a4 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c4 c GROUP BY p.pid
),
k5_b_c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a5 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c5 c GROUP BY p.pid
),
k5_b_c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a6 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c6 c GROUP BY p.pid
),
k5_b_c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a7 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c7 c GROUP BY p.pid
),
k5_b_c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a8 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c8 c GROUP BY p.pid
),
k5_b_c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a9 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c9 c GROUP BY p.pid
),
k5_b_c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM k5_b_a10 a JOIN points p USING (pid) GROUP BY a.cluster_id
),
k5_b_final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM points p, k5_b_c10 c GROUP BY p.pid
),
k5_b_cost AS MATERIALIZED (
    SELECT sum((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS sse
    FROM k5_b_final l JOIN points p USING (pid) JOIN k5_b_c10 c ON c.cluster_id = l.cluster_id
)
SELECT 'k5_a' AS init_set, r.cluster_id::INTEGER AS cluster_id, r.n_measurements, c.ly6c, c.cd11b, c.sca1, (SELECT sse FROM k5_a_cost) AS sse
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM k5_a_final GROUP BY cluster_id) r JOIN k5_a_c10 c USING (cluster_id)
WHERE (SELECT sse FROM k5_a_cost) <= (SELECT sse FROM k5_b_cost)
UNION ALL
SELECT 'k5_b' AS init_set, r.cluster_id::INTEGER AS cluster_id, r.n_measurements, c.ly6c, c.cd11b, c.sca1, (SELECT sse FROM k5_b_cost) AS sse
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM k5_b_final GROUP BY cluster_id) r JOIN k5_b_c10 c USING (cluster_id)
WHERE (SELECT sse FROM k5_a_cost) > (SELECT sse FROM k5_b_cost)
