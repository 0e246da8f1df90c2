-- Saved labelled points per cluster id, -1 included.
SELECT cluster_id::INTEGER AS cluster_id, count(*)::BIGINT AS n_measurements
FROM labelled_points GROUP BY cluster_id
