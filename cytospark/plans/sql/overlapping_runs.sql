-- Pairs of runs on one instrument with less than an hour between them.
WITH runs AS (
    SELECT u.instrument, u.sample_id, u.acquired_on, min(m.acquired_at) AS s, max(m.acquired_at) AS e
    FROM (SELECT DISTINCT instrument, sample_id, acquired_on FROM uploads) u
    JOIN measurements m ON m.sample_id = u.sample_id AND m.acquired_at::DATE = u.acquired_on GROUP BY ALL
)
SELECT a.instrument, a.sample_id AS first_sample, a.acquired_on AS first_day, b.sample_id AS second_sample, b.acquired_on AS second_day, b.s <= a.e AS overlaps
FROM runs a JOIN runs b ON a.instrument = b.instrument AND a.sample_id <> b.sample_id
    AND (a.s < b.s OR (a.s = b.s AND a.sample_id < b.sample_id)) AND b.s < a.e + INTERVAL 1 HOUR
