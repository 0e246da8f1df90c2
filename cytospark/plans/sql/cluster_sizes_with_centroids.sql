-- Saved cluster sizes with the saved centroid's coordinates; unmatched ids drop out.
SELECT s.cluster_id::INTEGER AS cluster_id, s.n_measurements, c.ly6c, c.cd11b, c.sca1
FROM (SELECT cluster_id, count(*)::BIGINT AS n_measurements FROM labelled_points GROUP BY cluster_id) s
JOIN fitted_centroids c USING (cluster_id)
