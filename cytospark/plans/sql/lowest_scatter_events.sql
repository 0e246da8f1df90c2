-- Per sample, the two valid events with the smallest forward scatter.
SELECT sample_id, rank::INTEGER AS rank, fsc_a, event_no, acquired_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY fsc_a, event_no, acquired_at) AS rank
    FROM measurements
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
) WHERE rank <= 2
