-- The three clustering markers of each valid event, packed as one point.
SELECT {'ly6c': ly6c, 'cd11b': cd11b, 'sca1': sca1} AS point FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
