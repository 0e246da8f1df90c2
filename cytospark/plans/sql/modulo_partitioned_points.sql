-- Saved points with their partition: the non-negative remainder of the cluster id by 4.
SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1, ((cluster_id % 4 + 4) % 4)::INTEGER AS partition_id
FROM labelled_points
