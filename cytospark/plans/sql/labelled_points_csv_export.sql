-- The exported labelled points read back: the saved table itself.
SELECT cluster_id::INTEGER AS cluster_id, ly6c, cd11b, sca1 FROM labelled_points
