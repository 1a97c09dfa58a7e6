-- Profile of both applicant tables after the constant fill: columns with at most 30 values
-- (and all text columns) become one 0/1 indicator per value; other columns keep their type.
WITH apps AS (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT * FROM application_test),
filled AS (
  SELECT coalesce(NAME_CONTRACT_TYPE, CASE WHEN (SELECT bool_or(NAME_CONTRACT_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_CONTRACT_TYPE,
         coalesce(CODE_GENDER, CASE WHEN (SELECT bool_or(CODE_GENDER = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS CODE_GENDER,
         coalesce(FLAG_OWN_CAR, CASE WHEN (SELECT bool_or(FLAG_OWN_CAR = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS FLAG_OWN_CAR,
         coalesce(FLAG_OWN_REALTY, CASE WHEN (SELECT bool_or(FLAG_OWN_REALTY = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS FLAG_OWN_REALTY,
         coalesce(CNT_CHILDREN, 10000) AS CNT_CHILDREN,
         coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 10000.0) AS AMT_INCOME_TOTAL,
         coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 10000.0) AS AMT_CREDIT,
         coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 10000.0) AS AMT_ANNUITY,
         coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END, 10000.0) AS AMT_GOODS_PRICE,
         coalesce(NAME_TYPE_SUITE, CASE WHEN (SELECT bool_or(NAME_TYPE_SUITE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_TYPE_SUITE,
         coalesce(NAME_INCOME_TYPE, CASE WHEN (SELECT bool_or(NAME_INCOME_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_INCOME_TYPE,
         coalesce(NAME_EDUCATION_TYPE, CASE WHEN (SELECT bool_or(NAME_EDUCATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_EDUCATION_TYPE,
         coalesce(NAME_FAMILY_STATUS, CASE WHEN (SELECT bool_or(NAME_FAMILY_STATUS = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_FAMILY_STATUS,
         coalesce(NAME_HOUSING_TYPE, CASE WHEN (SELECT bool_or(NAME_HOUSING_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_HOUSING_TYPE,
         coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END, 10000.0) AS REGION_POPULATION_RELATIVE,
         coalesce(DAYS_BIRTH, 10000) AS DAYS_BIRTH,
         coalesce(DAYS_EMPLOYED, 10000) AS DAYS_EMPLOYED,
         coalesce(DAYS_REGISTRATION, 10000) AS DAYS_REGISTRATION,
         coalesce(DAYS_ID_PUBLISH, 10000) AS DAYS_ID_PUBLISH,
         coalesce(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END, 10000.0) AS OWN_CAR_AGE,
         coalesce(FLAG_MOBIL, 10000) AS FLAG_MOBIL,
         coalesce(FLAG_EMP_PHONE, 10000) AS FLAG_EMP_PHONE,
         coalesce(FLAG_WORK_PHONE, 10000) AS FLAG_WORK_PHONE,
         coalesce(FLAG_PHONE, 10000) AS FLAG_PHONE,
         coalesce(FLAG_EMAIL, 10000) AS FLAG_EMAIL,
         coalesce(OCCUPATION_TYPE, CASE WHEN (SELECT bool_or(OCCUPATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS OCCUPATION_TYPE,
         coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END, 10000.0) AS CNT_FAM_MEMBERS,
         coalesce(REGION_RATING_CLIENT, 10000) AS REGION_RATING_CLIENT,
         coalesce(WEEKDAY_APPR_PROCESS_START, CASE WHEN (SELECT bool_or(WEEKDAY_APPR_PROCESS_START = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS WEEKDAY_APPR_PROCESS_START,
         coalesce(HOUR_APPR_PROCESS_START, 10000) AS HOUR_APPR_PROCESS_START,
         coalesce(ORGANIZATION_TYPE, CASE WHEN (SELECT bool_or(ORGANIZATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS ORGANIZATION_TYPE,
         coalesce(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END, 10000.0) AS EXT_SOURCE_1,
         coalesce(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END, 10000.0) AS EXT_SOURCE_2,
         coalesce(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END, 10000.0) AS EXT_SOURCE_3,
         coalesce(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END, 10000.0) AS APARTMENTS_AVG,
         coalesce(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END, 10000.0) AS TOTALAREA_MODE,
         coalesce(EMERGENCYSTATE_MODE, CASE WHEN (SELECT bool_or(EMERGENCYSTATE_MODE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS EMERGENCYSTATE_MODE,
         coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END, 10000.0) AS OBS_30_CNT_SOCIAL_CIRCLE,
         coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END, 10000.0) AS DEF_30_CNT_SOCIAL_CIRCLE,
         coalesce(DAYS_LAST_PHONE_CHANGE, 10000) AS DAYS_LAST_PHONE_CHANGE,
         coalesce(FLAG_DOCUMENT_3, 10000) AS FLAG_DOCUMENT_3,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_HOUR,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_DAY,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_WEEK,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_MON,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_QRT,
         coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END, 10000.0) AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM apps
), levels AS (
  SELECT DISTINCT 'NAME_CONTRACT_TYPE' AS C, CAST(NAME_CONTRACT_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'CODE_GENDER' AS C, CAST(CODE_GENDER AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_OWN_CAR' AS C, CAST(FLAG_OWN_CAR AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_OWN_REALTY' AS C, CAST(FLAG_OWN_REALTY AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'CNT_CHILDREN' AS C, CAST(CNT_CHILDREN AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_INCOME_TOTAL' AS C, CAST(AMT_INCOME_TOTAL AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_CREDIT' AS C, CAST(AMT_CREDIT AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_ANNUITY' AS C, CAST(AMT_ANNUITY AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_GOODS_PRICE' AS C, CAST(AMT_GOODS_PRICE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'NAME_TYPE_SUITE' AS C, CAST(NAME_TYPE_SUITE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'NAME_INCOME_TYPE' AS C, CAST(NAME_INCOME_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'NAME_EDUCATION_TYPE' AS C, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'NAME_FAMILY_STATUS' AS C, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'NAME_HOUSING_TYPE' AS C, CAST(NAME_HOUSING_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'REGION_POPULATION_RELATIVE' AS C, CAST(REGION_POPULATION_RELATIVE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DAYS_BIRTH' AS C, CAST(DAYS_BIRTH AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DAYS_EMPLOYED' AS C, CAST(DAYS_EMPLOYED AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DAYS_REGISTRATION' AS C, CAST(DAYS_REGISTRATION AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DAYS_ID_PUBLISH' AS C, CAST(DAYS_ID_PUBLISH AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'OWN_CAR_AGE' AS C, CAST(OWN_CAR_AGE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_MOBIL' AS C, CAST(FLAG_MOBIL AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_EMP_PHONE' AS C, CAST(FLAG_EMP_PHONE AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_WORK_PHONE' AS C, CAST(FLAG_WORK_PHONE AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_PHONE' AS C, CAST(FLAG_PHONE AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_EMAIL' AS C, CAST(FLAG_EMAIL AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'OCCUPATION_TYPE' AS C, CAST(OCCUPATION_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'CNT_FAM_MEMBERS' AS C, CAST(CNT_FAM_MEMBERS AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'REGION_RATING_CLIENT' AS C, CAST(REGION_RATING_CLIENT AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'WEEKDAY_APPR_PROCESS_START' AS C, CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'HOUR_APPR_PROCESS_START' AS C, CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'ORGANIZATION_TYPE' AS C, CAST(ORGANIZATION_TYPE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'EXT_SOURCE_1' AS C, CAST(EXT_SOURCE_1 AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'EXT_SOURCE_2' AS C, CAST(EXT_SOURCE_2 AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'EXT_SOURCE_3' AS C, CAST(EXT_SOURCE_3 AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'APARTMENTS_AVG' AS C, CAST(APARTMENTS_AVG AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'TOTALAREA_MODE' AS C, CAST(TOTALAREA_MODE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'EMERGENCYSTATE_MODE' AS C, CAST(EMERGENCYSTATE_MODE AS VARCHAR) AS V, true AS IS_TEXT, 'string' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'OBS_30_CNT_SOCIAL_CIRCLE' AS C, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DEF_30_CNT_SOCIAL_CIRCLE' AS C, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'DAYS_LAST_PHONE_CHANGE' AS C, CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'FLAG_DOCUMENT_3' AS C, CAST(FLAG_DOCUMENT_3 AS VARCHAR) AS V, false AS IS_TEXT, 'bigint' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS C, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_DAY' AS C, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS C, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_MON' AS C, CAST(AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_QRT' AS C, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
  UNION ALL
  SELECT DISTINCT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS C, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) AS V, false AS IS_TEXT, 'double' AS T FROM filled
), card AS (SELECT C, count(*) AS k, bool_or(IS_TEXT) AS IS_TEXT, any_value(T) AS T FROM levels GROUP BY C)
SELECT l.C || '_' || l.V AS COLUMN_NAME, 0.0 AS MISSING_PERCENT,
       CAST(CASE WHEN c.k = 1 THEN 1 ELSE 2 END AS BIGINT) AS DISTINCT_VALUES, 'int' AS DATA_TYPE
FROM levels l JOIN card c ON l.C = c.C WHERE c.IS_TEXT OR c.k <= 30
UNION ALL
SELECT C AS COLUMN_NAME, 0.0 AS MISSING_PERCENT, CAST(k AS BIGINT) AS DISTINCT_VALUES, T AS DATA_TYPE
FROM card WHERE NOT IS_TEXT AND k > 30
