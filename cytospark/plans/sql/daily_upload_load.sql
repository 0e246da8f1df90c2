-- Per upload day: runs, rows, repeated rows, and distinct rows inside and outside the scatter gate.
WITH arrived AS (
    SELECT u.uploaded_at::DATE AS load_day, m.*
    FROM measurements m JOIN uploads u ON u.sample_id = m.sample_id AND u.acquired_on = m.acquired_at::DATE
), loaded AS (
    SELECT DISTINCT * FROM arrived
), counts AS (
    SELECT load_day, count(*) AS n_loaded,
           count(*) FILTER (fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000) AS n_accepted
    FROM loaded GROUP BY load_day
)
SELECT load_day, count(DISTINCT (sample_id, acquired_at::DATE)) AS n_runs, count(*) AS n_rows,
       count(*) - any_value(n_loaded) AS n_repeats, any_value(n_accepted) AS n_accepted,
       any_value(n_loaded - n_accepted) AS n_quarantined
FROM arrived JOIN counts USING (load_day) GROUP BY load_day
