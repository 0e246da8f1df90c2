-- Points and squared error per saved cluster, plus a total row with a null id.
SELECT p.cluster_id::INTEGER AS cluster_id, count(*)::BIGINT AS n_points,
       sum((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
           + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS sse
FROM labelled_points p JOIN fitted_centroids c USING (cluster_id)
GROUP BY ROLLUP (p.cluster_id)
