-- Mean point of each saved cluster over its finite rows, label -1 left out.
SELECT cluster_id::INTEGER AS cluster_id,
       sum(ly6c) / count(*) AS ly6c, sum(cd11b) / count(*) AS cd11b, sum(sca1) / count(*) AS sca1,
       count(*)::BIGINT AS n_points
FROM labelled_points
WHERE cluster_id <> -1 AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
GROUP BY cluster_id
