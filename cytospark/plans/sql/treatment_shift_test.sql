-- Largest gap between the cumulative shares of treated and vehicle values, per tissue, treatment and marker.
WITH arms AS (
    SELECT DISTINCT sample_id, tissue, treatment FROM experiments WHERE tissue IS NOT NULL AND treatment IS NOT NULL
), long AS (
    SELECT tissue, treatment,
        unnest(['ly6c', 'cd45', 'cd11b', 'sca1', 'cd3', 'cd19', 'nk1_1', 'f4_80', 'ly6g', 'live_dead']) AS marker,
        unnest([ly6c, cd45, cd11b, sca1, cd3, cd19, nk1_1, f4_80, ly6g, live_dead]) AS v
    FROM measurements JOIN arms USING (sample_id)
    WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND well <> 'QC'
), counts AS (
    SELECT tissue, treatment, marker, v, count(*) AS n FROM long WHERE isfinite(v) GROUP BY ALL
), kinds AS (
    SELECT DISTINCT tissue, treatment, marker FROM counts WHERE treatment <> 'vehicle'
), both_arms AS (
    SELECT k.*, c.v, sum(c.n) FILTER (c.treatment <> 'vehicle') AS t, sum(c.n) FILTER (c.treatment = 'vehicle') AS u
    FROM kinds k JOIN counts c ON c.tissue = k.tissue AND c.marker = k.marker AND c.treatment IN (k.treatment, 'vehicle') GROUP BY ALL
), shares AS (
    SELECT tissue, treatment, marker, sum(t) OVER k AS n_treated, sum(u) OVER k AS n_vehicle,
        coalesce(sum(t) OVER (k ORDER BY v), 0) AS upto_t, coalesce(sum(u) OVER (k ORDER BY v), 0) AS upto_u
    FROM both_arms WINDOW k AS (PARTITION BY tissue, treatment, marker)
)
SELECT tissue, treatment, marker, n_treated::BIGINT AS n_treated, n_vehicle::BIGINT AS n_vehicle, max(abs(upto_t / n_treated - upto_u / n_vehicle)) AS gap
FROM shares WHERE n_vehicle IS NOT NULL GROUP BY ALL
