-- Label mix of training applicants whose total bureau debt exceeds half their total bureau credit.
WITH totals AS (
  SELECT SK_ID_CURR,
         sum(coalesce(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END, 0)) AS credit,
         sum(coalesce(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END, 0)) AS debt
  FROM bureau GROUP BY SK_ID_CURR
), ratio AS (
  SELECT a.SK_ID_CURR, a.TARGET,
         coalesce(t.debt / NULLIF(t.credit, 0), 0) AS r
  FROM application_train a LEFT JOIN totals t ON a.SK_ID_CURR = t.SK_ID_CURR
), kept AS (
  SELECT TARGET, count(*) AS n FROM ratio WHERE r > 0.5 GROUP BY TARGET
)
SELECT CAST(TARGET AS INTEGER) AS TARGET, CAST(n AS BIGINT) AS APPLICANTS,
       100.0 * n / sum(n) OVER () AS PERCENT
FROM kept
