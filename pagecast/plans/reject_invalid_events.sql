WITH rejected AS (SELECT part AS "partition", seq AS "offset", line FROM _valid WHERE NOT is_valid)
SELECT * FROM rejected
