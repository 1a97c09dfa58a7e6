-- Distinct values of each feature column after the constant fill; at most 30 makes a category.
WITH apps AS (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT * FROM application_test)
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_CONTRACT_TYPE, CASE WHEN (SELECT bool_or(NAME_CONTRACT_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_CONTRACT_TYPE, CASE WHEN (SELECT bool_or(NAME_CONTRACT_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'CODE_GENDER' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CODE_GENDER, CASE WHEN (SELECT bool_or(CODE_GENDER = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CODE_GENDER, CASE WHEN (SELECT bool_or(CODE_GENDER = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_OWN_CAR, CASE WHEN (SELECT bool_or(FLAG_OWN_CAR = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_OWN_CAR, CASE WHEN (SELECT bool_or(FLAG_OWN_CAR = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_OWN_REALTY, CASE WHEN (SELECT bool_or(FLAG_OWN_REALTY = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_OWN_REALTY, CASE WHEN (SELECT bool_or(FLAG_OWN_REALTY = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CNT_CHILDREN, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CNT_CHILDREN, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_TYPE_SUITE, CASE WHEN (SELECT bool_or(NAME_TYPE_SUITE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_TYPE_SUITE, CASE WHEN (SELECT bool_or(NAME_TYPE_SUITE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_INCOME_TYPE, CASE WHEN (SELECT bool_or(NAME_INCOME_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_INCOME_TYPE, CASE WHEN (SELECT bool_or(NAME_INCOME_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_EDUCATION_TYPE, CASE WHEN (SELECT bool_or(NAME_EDUCATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_EDUCATION_TYPE, CASE WHEN (SELECT bool_or(NAME_EDUCATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_FAMILY_STATUS, CASE WHEN (SELECT bool_or(NAME_FAMILY_STATUS = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_FAMILY_STATUS, CASE WHEN (SELECT bool_or(NAME_FAMILY_STATUS = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(NAME_HOUSING_TYPE, CASE WHEN (SELECT bool_or(NAME_HOUSING_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(NAME_HOUSING_TYPE, CASE WHEN (SELECT bool_or(NAME_HOUSING_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(DAYS_BIRTH, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(DAYS_BIRTH, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(DAYS_EMPLOYED, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(DAYS_EMPLOYED, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(DAYS_REGISTRATION, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(DAYS_REGISTRATION, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(DAYS_ID_PUBLISH, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(DAYS_ID_PUBLISH, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_MOBIL, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_MOBIL, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_EMP_PHONE, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_EMP_PHONE, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_WORK_PHONE, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_WORK_PHONE, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_PHONE, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_PHONE, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_EMAIL, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_EMAIL, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(OCCUPATION_TYPE, CASE WHEN (SELECT bool_or(OCCUPATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(OCCUPATION_TYPE, CASE WHEN (SELECT bool_or(OCCUPATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(REGION_RATING_CLIENT, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(REGION_RATING_CLIENT, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(WEEKDAY_APPR_PROCESS_START, CASE WHEN (SELECT bool_or(WEEKDAY_APPR_PROCESS_START = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(WEEKDAY_APPR_PROCESS_START, CASE WHEN (SELECT bool_or(WEEKDAY_APPR_PROCESS_START = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(HOUR_APPR_PROCESS_START, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(HOUR_APPR_PROCESS_START, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(ORGANIZATION_TYPE, CASE WHEN (SELECT bool_or(ORGANIZATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(ORGANIZATION_TYPE, CASE WHEN (SELECT bool_or(ORGANIZATION_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(EMERGENCYSTATE_MODE, CASE WHEN (SELECT bool_or(EMERGENCYSTATE_MODE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(EMERGENCYSTATE_MODE, CASE WHEN (SELECT bool_or(EMERGENCYSTATE_MODE = 'N') FROM apps) THEN '10000' ELSE 'N' END)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(DAYS_LAST_PHONE_CHANGE, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(DAYS_LAST_PHONE_CHANGE, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(FLAG_DOCUMENT_3, 10000)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(FLAG_DOCUMENT_3, 10000)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END, 10000.0)) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END, 10000.0)) <= 30 AS IS_CATEGORY FROM apps
