-- Per-sample acquisition quality counts.
SELECT sample_id,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS n_valid,
       count(*) FILTER (WHERE fsc_a IS NULL OR ssc_a IS NULL)::BIGINT AS n_scatter_null,
       count(*) FILTER (WHERE fsc_a IS NOT NULL AND ssc_a IS NOT NULL
                        AND NOT (fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000))::BIGINT AS n_out_of_range,
       count(*) FILTER (WHERE NOT coalesce(isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1), false))::BIGINT AS n_bad_markers,
       min(acquired_at) AS first_acquired,
       max(acquired_at) AS last_acquired
FROM measurements GROUP BY sample_id
