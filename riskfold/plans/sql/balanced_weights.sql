-- Class weight n / (k * n_c) of every training row.
WITH c AS (SELECT TARGET, count(*) AS n_c FROM application_train GROUP BY TARGET),
     t AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT a.SK_ID_CURR, CAST(a.TARGET AS INTEGER) AS TARGET, CAST(t.n AS DOUBLE) / (t.k * c.n_c) AS WEIGHT
FROM application_train a JOIN c ON a.TARGET = c.TARGET, t
