-- Sessions of each sample's rows, split where the next row comes more than ten seconds later.
WITH marked AS (
    SELECT *, acquired_at > lag(acquired_at) OVER w + INTERVAL 10 SECOND AS paused
    FROM measurements WINDOW w AS (PARTITION BY sample_id ORDER BY acquired_at)
), numbered AS (
    SELECT *, 1 + sum(coalesce(paused, false)::INT) OVER (PARTITION BY sample_id ORDER BY acquired_at) AS session_no FROM marked
)
SELECT sample_id, session_no::BIGINT AS session_no, min(acquired_at) AS started_at, max(acquired_at) AS ended_at, count(*) AS n_rows,
    count(*) FILTER (fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000) AS n_valid
FROM numbered GROUP BY ALL
