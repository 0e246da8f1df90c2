-- Euclidean distance of each saved point to its own centroid.
SELECT p.cluster_id::INTEGER AS cluster_id, p.ly6c, p.cd11b, p.sca1,
       sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
            + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS residual
FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
