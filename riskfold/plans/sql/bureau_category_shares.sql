-- Share of each applicant's bureau rows at each level of each string column;
-- rows with a NULL level stay in the denominator.
WITH long AS (
  SELECT SK_ID_CURR, 'CREDIT_ACTIVE' AS COLUMN_NAME, CREDIT_ACTIVE AS LEVEL FROM bureau
  UNION ALL
  SELECT SK_ID_CURR, 'CREDIT_CURRENCY' AS COLUMN_NAME, CREDIT_CURRENCY AS LEVEL FROM bureau
  UNION ALL
  SELECT SK_ID_CURR, 'CREDIT_TYPE' AS COLUMN_NAME, CREDIT_TYPE AS LEVEL FROM bureau
), counts AS (
  SELECT SK_ID_CURR, COLUMN_NAME, LEVEL, count(*) AS n
  FROM long GROUP BY SK_ID_CURR, COLUMN_NAME, LEVEL
), totals AS (
  SELECT SK_ID_CURR, COLUMN_NAME, sum(n) AS total FROM counts GROUP BY SK_ID_CURR, COLUMN_NAME
)
SELECT c.SK_ID_CURR, c.COLUMN_NAME, c.LEVEL, CAST(c.n AS DOUBLE) / t.total AS SHARE
FROM counts c JOIN totals t ON c.SK_ID_CURR = t.SK_ID_CURR AND c.COLUMN_NAME = t.COLUMN_NAME
WHERE c.LEVEL IS NOT NULL
