-- The original outlier score: the first term uses the centroid's second coordinate.
SELECT p.cluster_id::INTEGER AS cluster_id, p.ly6c, p.cd11b, p.sca1,
       sqrt((p.ly6c - c.cd11b) * (p.ly6c - c.cd11b) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
            + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS residual
FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
