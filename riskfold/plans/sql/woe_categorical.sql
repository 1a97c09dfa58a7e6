-- WoE table of the categorical training features: string columns, and numeric columns with
-- at most two distinct values counting NULL as one; one bin per value ranked by its text, BIN 0 for NULL.
WITH long AS (
  SELECT 'NAME_CONTRACT_TYPE' AS VAR_NAME, NAME_CONTRACT_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'CODE_GENDER' AS VAR_NAME, CODE_GENDER AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_OWN_CAR' AS VAR_NAME, FLAG_OWN_CAR AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS VAR_NAME, FLAG_OWN_REALTY AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'CNT_CHILDREN' AS VAR_NAME, CAST(CNT_CHILDREN AS VARCHAR) AS CATEGORY, CAST(CNT_CHILDREN AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_CREDIT' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_ANNUITY' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'NAME_TYPE_SUITE' AS VAR_NAME, NAME_TYPE_SUITE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'NAME_INCOME_TYPE' AS VAR_NAME, NAME_INCOME_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'NAME_EDUCATION_TYPE' AS VAR_NAME, NAME_EDUCATION_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'NAME_FAMILY_STATUS' AS VAR_NAME, NAME_FAMILY_STATUS AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'NAME_HOUSING_TYPE' AS VAR_NAME, NAME_HOUSING_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS VAR_NAME, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DAYS_BIRTH' AS VAR_NAME, CAST(DAYS_BIRTH AS VARCHAR) AS CATEGORY, CAST(DAYS_BIRTH AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DAYS_EMPLOYED' AS VAR_NAME, CAST(DAYS_EMPLOYED AS VARCHAR) AS CATEGORY, CAST(DAYS_EMPLOYED AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DAYS_REGISTRATION' AS VAR_NAME, CAST(DAYS_REGISTRATION AS VARCHAR) AS CATEGORY, CAST(DAYS_REGISTRATION AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS VAR_NAME, CAST(DAYS_ID_PUBLISH AS VARCHAR) AS CATEGORY, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'OWN_CAR_AGE' AS VAR_NAME, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_MOBIL' AS VAR_NAME, CAST(FLAG_MOBIL AS VARCHAR) AS CATEGORY, CAST(FLAG_MOBIL AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS VAR_NAME, CAST(FLAG_EMP_PHONE AS VARCHAR) AS CATEGORY, CAST(FLAG_EMP_PHONE AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS VAR_NAME, CAST(FLAG_WORK_PHONE AS VARCHAR) AS CATEGORY, CAST(FLAG_WORK_PHONE AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_PHONE' AS VAR_NAME, CAST(FLAG_PHONE AS VARCHAR) AS CATEGORY, CAST(FLAG_PHONE AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_EMAIL' AS VAR_NAME, CAST(FLAG_EMAIL AS VARCHAR) AS CATEGORY, CAST(FLAG_EMAIL AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'OCCUPATION_TYPE' AS VAR_NAME, OCCUPATION_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS VAR_NAME, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS VAR_NAME, CAST(REGION_RATING_CLIENT AS VARCHAR) AS CATEGORY, CAST(REGION_RATING_CLIENT AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS VAR_NAME, WEEKDAY_APPR_PROCESS_START AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS VAR_NAME, CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS CATEGORY, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'ORGANIZATION_TYPE' AS VAR_NAME, ORGANIZATION_TYPE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'EXT_SOURCE_1' AS VAR_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'EXT_SOURCE_2' AS VAR_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'EXT_SOURCE_3' AS VAR_NAME, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'APARTMENTS_AVG' AS VAR_NAME, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'TOTALAREA_MODE' AS VAR_NAME, CAST(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS VAR_NAME, EMERGENCYSTATE_MODE AS CATEGORY, CAST(NULL AS DOUBLE) AS V, TARGET AS Y, false AS NUM FROM application_train
UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS VAR_NAME, CAST(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS VAR_NAME, CAST(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS VAR_NAME, CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) AS CATEGORY, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS VAR_NAME, CAST(FLAG_DOCUMENT_3 AS VARCHAR) AS CATEGORY, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS V, TARGET AS Y, true AS NUM FROM application_train
UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS VAR_NAME, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS VARCHAR) AS CATEGORY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS V, TARGET AS Y, true AS NUM FROM application_train
), cats AS (
  SELECT VAR_NAME FROM long GROUP BY VAR_NAME
  HAVING bool_or(NOT NUM) OR count(DISTINCT V) + max(CASE WHEN V IS NULL THEN 1 ELSE 0 END) <= 2
), bins AS (
  SELECT VAR_NAME, CATEGORY, min(V) AS V, count(*) AS COUNT, sum(Y) AS EVENT
  FROM long WHERE VAR_NAME IN (SELECT VAR_NAME FROM cats)
  GROUP BY VAR_NAME, CATEGORY
), ranked AS (
  SELECT *, CASE WHEN CATEGORY IS NULL THEN 0
                 ELSE row_number() OVER (PARTITION BY VAR_NAME ORDER BY CATEGORY NULLS LAST) END AS BIN,
         sum(EVENT) OVER (PARTITION BY VAR_NAME) AS TE,
         sum(COUNT - EVENT) OVER (PARTITION BY VAR_NAME) AS TN
  FROM bins
), dist AS (
  SELECT *, CAST(EVENT AS DOUBLE) / NULLIF(TE, 0) AS DE, CAST(COUNT - EVENT AS DOUBLE) / NULLIF(TN, 0) AS DN
  FROM ranked
), w AS (
  SELECT *, CASE WHEN DE IS NULL OR DN IS NULL OR (DE = 0 AND DN = 0) THEN NULL
                 WHEN DE = 0 OR DN = 0 THEN 0.0 ELSE ln(DE / DN) END AS WOE
  FROM dist
)
SELECT VAR_NAME, CAST(BIN AS INTEGER) AS BIN, CATEGORY, V AS MIN_VALUE, V AS MAX_VALUE,
       CAST(COUNT AS BIGINT) AS COUNT, CAST(EVENT AS BIGINT) AS EVENT,
       CAST(EVENT AS DOUBLE) / COUNT AS EVENT_RATE, CAST(COUNT - EVENT AS BIGINT) AS NONEVENT,
       CAST(COUNT - EVENT AS DOUBLE) / COUNT AS NON_EVENT_RATE,
       DE AS DIST_EVENT, DN AS DIST_NON_EVENT, WOE,
       coalesce(sum((DE - DN) * WOE) OVER (PARTITION BY VAR_NAME), 0.0) AS IV
FROM w
