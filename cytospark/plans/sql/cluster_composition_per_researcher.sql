-- Share of each researcher's valid events in each saved cluster.
WITH stripped AS (
    SELECT sample_id,
           regexp_replace(coalesce(researchers, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM experiments
), body AS (
    SELECT sample_id, s, regexp_replace(s, '(;[\t\n\x0B\f\r ]?)+$', '') AS b FROM stripped
), pairs AS (
    SELECT unnest(CASE WHEN b = '' AND s <> '' THEN []::VARCHAR[]
                       ELSE string_split_regex(b, ';[\t\n\x0B\f\r ]?') END) AS researcher,
           sample_id
    FROM body
), valid AS (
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
, per_sample AS (
    SELECT sample_id, cluster_id, count(*) AS n FROM labelled GROUP BY sample_id, cluster_id
), per AS (
    SELECT researcher, cluster_id, sum(n)::BIGINT AS n_events
    FROM (SELECT DISTINCT researcher, sample_id FROM pairs) p JOIN per_sample USING (sample_id)
    GROUP BY researcher, cluster_id
)
SELECT researcher, cluster_id, n_events, n_events / sum(n_events) OVER (PARTITION BY researcher) AS fraction FROM per
