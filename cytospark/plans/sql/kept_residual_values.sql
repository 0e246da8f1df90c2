-- The residual of every kept point.
WITH scored AS (
    SELECT p.cluster_id::INTEGER AS cluster_id, p.ly6c, p.cd11b, p.sca1,
           sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
                + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS residual
    FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY residual, ly6c, cd11b, sca1) AS rn,
           ceil(0.9::DOUBLE * count(*) OVER (PARTITION BY cluster_id)) AS need
    FROM scored
)
SELECT cluster_id, residual FROM ranked WHERE rn <= need
