-- Income above credit, and employment, annuity and credit as percents; placeholder employment blanked.
WITH s AS (SELECT max(DAYS_EMPLOYED) AS sentinel FROM application_train),
apps AS (
  SELECT SK_ID_CURR, 'train' AS SPLIT, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test' AS SPLIT, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED FROM application_test
), c AS (
  SELECT SK_ID_CURR, SPLIT,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann,
         CAST(DAYS_BIRTH AS DOUBLE) AS birth,
         CAST(NULLIF(DAYS_EMPLOYED, s.sentinel) AS DOUBLE) AS emp
  FROM apps, s
)
SELECT SK_ID_CURR, SPLIT,
       coalesce(inc > cred, false) AS Credit_flag,
       emp / NULLIF(birth, 0) * 100 AS Percent_Days_employed,
       ann / NULLIF(inc, 0) * 100 AS Annuity_as_percent_income,
       cred / NULLIF(inc, 0) * 100 AS Credit_as_percent_income
FROM c
