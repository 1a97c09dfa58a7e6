-- AUC of each numeric training column as a score of TARGET = 1, ties counting half (rank-sum form).
WITH long AS (
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, CAST(CNT_CHILDREN AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(DAYS_BIRTH AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(DAYS_EMPLOYED AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(DAYS_REGISTRATION AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME, CAST(FLAG_MOBIL AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME, CAST(FLAG_EMP_PHONE AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME, CAST(FLAG_WORK_PHONE AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME, CAST(FLAG_PHONE AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME, CAST(FLAG_EMAIL AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(REGION_RATING_CLIENT AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME, CAST(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS DOUBLE) AS V, TARGET FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE) AS V, TARGET FROM application_train
), ranked AS (
  SELECT COLUMN_NAME, TARGET,
         rank() OVER (PARTITION BY COLUMN_NAME ORDER BY V)
           + (count(*) OVER (PARTITION BY COLUMN_NAME, V) - 1) / 2.0 AS r
  FROM long WHERE V IS NOT NULL
)
SELECT COLUMN_NAME, CAST(count(*) AS BIGINT) AS ROWS, CAST(count_if(TARGET = 1) AS BIGINT) AS POSITIVES,
       CASE WHEN count_if(TARGET = 1) > 0 AND count_if(TARGET <> 1) > 0 THEN
         (sum(CASE WHEN TARGET = 1 THEN r ELSE 0 END) - count_if(TARGET = 1) * (count_if(TARGET = 1) + 1) / 2.0)
         / (count_if(TARGET = 1) * count_if(TARGET <> 1)) END AS AUC
FROM ranked GROUP BY COLUMN_NAME
