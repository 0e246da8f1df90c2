-- One (researcher, sample) row per listed name, split by the original separator rules.
WITH stripped AS (
    SELECT sample_id,
           regexp_replace(coalesce(researchers, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM experiments
), body AS (
    SELECT sample_id, s, regexp_replace(s, '(;[\t\n\x0B\f\r ]?)+$', '') AS b FROM stripped
)
SELECT unnest(CASE WHEN b = '' AND s <> '' THEN []::VARCHAR[]
                   ELSE string_split_regex(b, ';[\t\n\x0B\f\r ]?') END) AS researcher,
       sample_id
FROM body
