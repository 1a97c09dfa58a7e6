-- Per applicant: bureau credit count, distinct credit types, totals and ratios of totals.
WITH b AS (
  SELECT SK_ID_CURR,
         count(SK_ID_BUREAU) AS n,
         count(DISTINCT CREDIT_TYPE) AS types,
         sum(coalesce(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END, 0)) AS credit,
         sum(coalesce(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END, 0)) AS debt,
         sum(coalesce(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END, 0)) AS overdue
  FROM bureau GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(b.n, 0) AS BIGINT) AS BUREAU_LOAN_COUNT,
       CAST(coalesce(b.types, 0) AS BIGINT) AS BUREAU_LOAN_TYPES,
       CAST(coalesce(b.credit, 0) AS DOUBLE) AS TOTAL_CREDIT_SUM,
       CAST(coalesce(b.debt, 0) AS DOUBLE) AS TOTAL_CREDIT_SUM_DEBT,
       CAST(coalesce(b.overdue, 0) AS DOUBLE) AS TOTAL_CUSTOMER_OVERDUE,
       CAST(coalesce(b.debt / NULLIF(b.credit, 0), 0) AS DOUBLE) AS DEBT_CREDIT_RATIO,
       CAST(coalesce(b.overdue / NULLIF(b.debt, 0), 0) AS DOUBLE) AS OVERDUE_DEBT_RATIO
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
