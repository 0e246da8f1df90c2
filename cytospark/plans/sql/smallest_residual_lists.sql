-- Per saved cluster, the ascending list of its smallest ceil(0.9 n) residuals.
WITH scored AS (
    SELECT p.cluster_id::INTEGER AS cluster_id,
           sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
                + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS residual
    FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY residual) AS rn,
           ceil(0.9::DOUBLE * count(*) OVER (PARTITION BY cluster_id)) AS need
    FROM scored
)
SELECT cluster_id, list(residual ORDER BY residual) AS residuals FROM ranked WHERE rn <= need GROUP BY cluster_id
