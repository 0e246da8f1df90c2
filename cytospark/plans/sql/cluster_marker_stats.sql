-- Per saved cluster and marker: finite count, mean, sample stddev, min and max.
WITH valid AS (
    SELECT row_number() OVER () AS rid, * FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
), dist AS (
    SELECT v.rid, c.cluster_id,
           sqrt((v.ly6c - c.ly6c) * (v.ly6c - c.ly6c) + (v.cd11b - c.cd11b) * (v.cd11b - c.cd11b)
                + (v.sca1 - c.sca1) * (v.sca1 - c.sca1)) AS d
    FROM valid v, fitted_centroids c
    WHERE isfinite(v.ly6c) AND isfinite(v.cd11b) AND isfinite(v.sca1)
), best AS (
    SELECT rid, min({'d': d, 'i': cluster_id}).i AS cluster_id FROM dist WHERE NOT isnan(d) GROUP BY rid
), labelled AS (
    SELECT v.*, coalesce(b.cluster_id, -1)::INTEGER AS cluster_id
    FROM valid v LEFT JOIN best b USING (rid)
)
, finite AS (
    SELECT * FROM labelled WHERE cluster_id <> -1
), long AS (
    UNPIVOT finite ON ly6c, cd45, cd11b, sca1, cd3, cd19, nk1_1, f4_80, ly6g, live_dead INTO NAME marker VALUE v
)
SELECT cluster_id, marker,
       count(v) FILTER (WHERE isfinite(v))::BIGINT AS n,
       avg(v) FILTER (WHERE isfinite(v)) AS mean,
       stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev,
       min(v) FILTER (WHERE isfinite(v)) AS min,
       max(v) FILTER (WHERE isfinite(v)) AS max
FROM long GROUP BY cluster_id, marker
