-- Each saved point with its own cluster's centroid coordinates.
SELECT p.cluster_id::INTEGER AS cluster_id, p.ly6c, p.cd11b, p.sca1,
       c.ly6c AS c_ly6c, c.cd11b AS c_cd11b, c.sca1 AS c_sca1
FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
