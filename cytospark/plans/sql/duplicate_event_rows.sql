-- Measurement rows present more than once, with their number of copies.
SELECT sample_id, event_no, acquired_at, count(*)::BIGINT AS copies
FROM measurements
GROUP BY sample_id, fsc_a, ssc_a, fsc_h, ly6c, cd45, cd11b, sca1, cd3, cd19, nk1_1, f4_80, ly6g, live_dead, well, event_no, acquired_at
HAVING count(*) > 1
