-- uses: trip_warehouse
flags AS (
    SELECT unnest([r0, r1, r2, r3, r4, r5]) AS fired, unnest([0, 1, 2, 3, 4, 5]) AS rule, row_number() OVER () AS rid
    FROM judged
),
rules AS (SELECT range AS r FROM range(6)),
pairs AS (SELECT a.r AS rule_a, b.r AS rule_b FROM rules a JOIN rules b ON a.r <= b.r),
fired AS (SELECT rid, rule FROM flags WHERE fired)
SELECT CAST(p.rule_a AS INTEGER) AS rule_a, CAST(p.rule_b AS INTEGER) AS rule_b,
       count(f2.rid) AS rows
FROM pairs p
LEFT JOIN fired f1 ON f1.rule = p.rule_a
LEFT JOIN fired f2 ON f2.rule = p.rule_b AND f2.rid = f1.rid
GROUP BY ALL
