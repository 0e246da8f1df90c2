-- Events per sample and set of positive markers, at the cuts with the smallest squares around both means.
WITH cells AS (
    SELECT sample_id, ['ly6c', 'cd45', 'cd11b', 'sca1', 'cd3', 'cd19', 'nk1_1', 'f4_80', 'ly6g', 'live_dead'] AS names,
        [ly6c, cd45, cd11b, sca1, cd3, cd19, nk1_1, f4_80, ly6g, live_dead] AS v
    FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND well <> 'QC'
), long AS (
    SELECT unnest(names) AS marker, unnest(v) AS v FROM cells
), finite AS (SELECT * FROM long WHERE isfinite(v)
), tried AS (
    SELECT DISTINCT marker, (floor(v * 4) + 1) / 4 AS cut FROM finite
), scored AS (
    SELECT t.marker, t.cut, var_pop(v) FILTER (v < cut) * count(*) FILTER (v < cut) + var_pop(v) FILTER (v >= cut) * count(*) FILTER (v >= cut) AS squares
    FROM tried t JOIN finite f ON t.marker = f.marker GROUP BY ALL HAVING count(*) FILTER (v >= cut) > 0
), cuts AS (
    SELECT map_from_entries(list((marker, cut))) AS cut FROM (SELECT marker, arg_min(cut, (squares, cut)) AS cut FROM scored GROUP BY marker)
), counts AS (
    SELECT sample_id, array_to_string(list_filter(names, lambda m, i: coalesce(v[i] >= cut[m], false)), ' ') AS phenotype, count(*) AS n_events
    FROM cells, cuts WHERE len(list_filter(v, lambda x: x IS NOT NULL AND isfinite(x))) = 10 GROUP BY ALL
)
SELECT *, n_events / sum(n_events) OVER (PARTITION BY sample_id) AS fraction FROM counts
