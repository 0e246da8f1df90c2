-- Researcher spellings that share a canonical form with another spelling.
WITH stripped AS (
    SELECT sample_id,
           regexp_replace(coalesce(researchers, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM experiments
), body AS (
    SELECT sample_id, s, regexp_replace(s, '(;[\t\n\x0B\f\r ]?)+$', '') AS b FROM stripped
), tokens AS (
    SELECT unnest(CASE WHEN b = '' AND s <> '' THEN []::VARCHAR[]
                       ELSE string_split_regex(b, ';[\t\n\x0B\f\r ]?') END) AS variant
    FROM body
), spellings AS (
    SELECT variant, count(*)::BIGINT AS occurrences,
           lower(regexp_replace(nfc_normalize(variant), '^\s+|\s+$', '', 'g')) AS canonical
    FROM tokens GROUP BY variant
)
SELECT canonical, variant, occurrences FROM spellings
WHERE canonical <> '' AND canonical IN (
    SELECT canonical FROM spellings GROUP BY canonical HAVING count(*) > 1)
