-- The original trim: keep the smallest scores as a multiset and join points back by score.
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
)
SELECT cluster_id, ly6c, cd11b, sca1, score FROM joined
