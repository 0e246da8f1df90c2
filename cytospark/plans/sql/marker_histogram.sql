-- Finite marker values of valid events in quarter-unit bins.
WITH valid AS (
    SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
), long AS (
    UNPIVOT valid ON ly6c, cd45, cd11b, sca1, cd3, cd19, nk1_1, f4_80, ly6g, live_dead INTO NAME marker VALUE v
)
SELECT marker, floor(v * 4) / 4 AS bin_start, count(*)::BIGINT AS n_events
FROM long WHERE isfinite(v) GROUP BY marker, bin_start
