-- Daily share of bead events in each saved cluster.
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
SELECT acquired_at::DATE AS day, cluster_id, count(*)::BIGINT AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY acquired_at::DATE) AS fraction
FROM labelled WHERE well = 'QC' GROUP BY day, cluster_id
