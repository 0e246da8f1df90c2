-- Pairs of different, non-empty names listed on the same sample, with shared samples and valid events.
WITH stripped AS (
    SELECT sample_id,
           regexp_replace(coalesce(researchers, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM experiments
), body AS (
    SELECT sample_id, s, regexp_replace(s, '(;[\t\n\x0B\f\r ]?)+$', '') AS b FROM stripped
), listed AS (
    SELECT DISTINCT sample_id, unnest(CASE WHEN b = '' AND s <> '' THEN []::VARCHAR[]
                                           ELSE string_split_regex(b, ';[\t\n\x0B\f\r ]?') END) AS researcher
    FROM body
), counts AS (
    SELECT sample_id, count(*) AS n FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 GROUP BY sample_id
)
SELECT a.researcher AS researcher_a, b.researcher AS researcher_b, count(*) AS n_samples, sum(n)::BIGINT AS n_measurements
FROM listed a JOIN listed b USING (sample_id) JOIN counts USING (sample_id)
WHERE a.researcher < b.researcher AND a.researcher <> ''
GROUP BY ALL
