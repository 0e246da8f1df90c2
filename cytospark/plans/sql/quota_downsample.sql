-- The first last_index + 1 events of each sample, quota from the quota table.
WITH q AS (
    SELECT sample_id, max(last_index) AS last_index FROM sample_quotas
    WHERE last_index IS NOT NULL GROUP BY sample_id
)
SELECT sample_id, event_no, acquired_at FROM (
    SELECT m.sample_id, m.event_no, m.acquired_at, q.last_index,
           row_number() OVER (PARTITION BY m.sample_id ORDER BY m.event_no, m.acquired_at) AS rn
    FROM measurements m JOIN q USING (sample_id)
) WHERE rn <= last_index + 1
