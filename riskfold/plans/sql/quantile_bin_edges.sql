-- Exact twenty-bin equal-frequency edges (linear interpolation) of every continuous training feature:
-- numeric, not the id or label, more than two distinct values with NULL counted as one.
WITH long AS (
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, CAST(CNT_CHILDREN AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(DAYS_BIRTH AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(DAYS_EMPLOYED AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(DAYS_REGISTRATION AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME, CAST(FLAG_MOBIL AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME, CAST(FLAG_EMP_PHONE AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME, CAST(FLAG_WORK_PHONE AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME, CAST(FLAG_PHONE AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME, CAST(FLAG_EMAIL AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(REGION_RATING_CLIENT AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME, CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS X, TARGET AS Y FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS X, TARGET AS Y FROM application_train
), cont AS (
  SELECT COLUMN_NAME FROM long GROUP BY COLUMN_NAME
  HAVING count(DISTINCT X) + max(CASE WHEN X IS NULL THEN 1 ELSE 0 END) > 2
), q AS (
  SELECT COLUMN_NAME, quantile_cont(X, [0/20, 1/20, 2/20, 3/20, 4/20, 5/20, 6/20, 7/20, 8/20, 9/20, 10/20, 11/20, 12/20, 13/20, 14/20, 15/20, 16/20, 17/20, 18/20, 19/20, 20/20]) AS e
  FROM long WHERE X IS NOT NULL AND COLUMN_NAME IN (SELECT COLUMN_NAME FROM cont)
  GROUP BY COLUMN_NAME
)
SELECT COLUMN_NAME, CAST(i - 1 AS INTEGER) AS EDGE_INDEX, e[i] AS EDGE
FROM q, range(1, 22) t(i)
