-- Valid events per researcher per calendar month.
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
), monthly AS (
    SELECT sample_id, date_trunc('month', acquired_at)::DATE AS month, count(*)::BIGINT AS n_measurements
    FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    GROUP BY sample_id, month
)
SELECT researcher, month, sum(n_measurements)::BIGINT AS n_measurements
FROM pairs JOIN monthly USING (sample_id)
GROUP BY researcher, month
HAVING sum(n_measurements) > 0
