-- Each experiment row's researcher text with its list of names.
WITH stripped AS (
    SELECT sample_id, researchers,
           regexp_replace(coalesce(researchers, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM experiments
), body AS (
    SELECT sample_id, researchers, s, regexp_replace(s, '(;[\t\n\x0B\f\r ]?)+$', '') AS b FROM stripped
)
SELECT sample_id, researchers,
       CASE WHEN b = '' AND s <> '' THEN []::VARCHAR[]
            ELSE string_split_regex(b, ';[\t\n\x0B\f\r ]?') END AS names
FROM body
