-- The original recluster job: legacy score and join-back, ten rounds from 'k5_a', ids as text.
WITH scored AS MATERIALIZED (
    SELECT p.cluster_id::INTEGER AS cluster_id, p.ly6c, p.cd11b, p.sca1, sqrt((p.ly6c - c.cd11b) * (p.ly6c - c.cd11b) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS score
    FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
),
ranked AS MATERIALIZED (
    SELECT cluster_id, score, row_number() OVER (PARTITION BY cluster_id ORDER BY score) AS rn,
           ceil(0.9::DOUBLE * count(*) OVER (PARTITION BY cluster_id)) AS need
    FROM scored
),
joined AS MATERIALIZED (
    SELECT s.cluster_id, s.ly6c, s.cd11b, s.sca1, s.score
    FROM (SELECT cluster_id, score FROM ranked WHERE rn <= need) k
    JOIN scored s ON s.cluster_id = k.cluster_id AND (s.score = k.score OR (isnan(s.score) AND isnan(k.score)))
),
kept AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM joined WHERE isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
),
c0 AS MATERIALIZED (
    SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_a'
),
a1 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c0 c GROUP BY p.pid
),
c1 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a1 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a2 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c1 c GROUP BY p.pid
),
c2 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a2 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a3 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c2 c GROUP BY p.pid
),
c3 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a3 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a4 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c3 c GROUP BY p.pid
),
c4 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a4 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a5 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c4 c GROUP BY p.pid
),
c5 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a5 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a6 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c5 c GROUP BY p.pid
),
c6 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a6 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a7 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c6 c GROUP BY p.pid
),
c7 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a7 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a8 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c7 c GROUP BY p.pid
),
c8 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a8 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a9 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c8 c GROUP BY p.pid
),
c9 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a9 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
a10 AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c9 c GROUP BY p.pid
),
c10 AS MATERIALIZED (
    SELECT a.cluster_id, sum(p.ly6c) / count(*) AS ly6c, sum(p.cd11b) / count(*) AS cd11b, sum(p.sca1) / count(*) AS sca1
    FROM a10 a JOIN kept p USING (pid) GROUP BY a.cluster_id
),
final AS MATERIALIZED (
    SELECT p.pid, min({'d': sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)), 'i': c.cluster_id}).i AS cluster_id
    FROM kept p, c10 c GROUP BY p.pid
)
SELECT s.cluster_id::INTEGER AS cluster_id, s.n_measurements, c.ly6c, c.cd11b, c.sca1
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM final GROUP BY cluster_id) s
JOIN c10 c USING (cluster_id)
ORDER BY s.cluster_id::VARCHAR
