-- Approximate distinct samples per researcher, stated exactly.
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
), counts AS (
    SELECT sample_id, count(*)::BIGINT AS n_measurements
    FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    GROUP BY sample_id
)
SELECT researcher, count(DISTINCT sample_id)::BIGINT AS n_samples FROM pairs GROUP BY researcher
