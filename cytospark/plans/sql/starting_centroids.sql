-- The starting set 'k5_a'.
SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM initial_centroids WHERE init_set = 'k5_a'
