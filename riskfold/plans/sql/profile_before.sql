-- Missing percent (half-even, whole numbers), distinct values and type of each feature column of both tables.
WITH apps AS (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT * FROM application_test)
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_CONTRACT_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_CONTRACT_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'CODE_GENDER' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CODE_GENDER)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CODE_GENDER) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_OWN_CAR)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_OWN_CAR) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_OWN_REALTY)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_OWN_REALTY) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CNT_CHILDREN)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CNT_CHILDREN) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_TYPE_SUITE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_TYPE_SUITE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_INCOME_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_INCOME_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_EDUCATION_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_EDUCATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_FAMILY_STATUS)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_FAMILY_STATUS) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(NAME_HOUSING_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT NAME_HOUSING_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(DAYS_BIRTH)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT DAYS_BIRTH) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(DAYS_EMPLOYED)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT DAYS_EMPLOYED) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(DAYS_REGISTRATION)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT DAYS_REGISTRATION) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(DAYS_ID_PUBLISH)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT DAYS_ID_PUBLISH) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_MOBIL)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_MOBIL) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_EMP_PHONE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_EMP_PHONE) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_WORK_PHONE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_WORK_PHONE) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_PHONE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_PHONE) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_EMAIL)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_EMAIL) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(OCCUPATION_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT OCCUPATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(REGION_RATING_CLIENT)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT REGION_RATING_CLIENT) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(WEEKDAY_APPR_PROCESS_START)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(HOUR_APPR_PROCESS_START)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT HOUR_APPR_PROCESS_START) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(ORGANIZATION_TYPE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT ORGANIZATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(EMERGENCYSTATE_MODE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT EMERGENCYSTATE_MODE) AS BIGINT) AS DISTINCT_VALUES, 'string' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(DAYS_LAST_PHONE_CHANGE)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT DAYS_LAST_PHONE_CHANGE) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(FLAG_DOCUMENT_3)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT FLAG_DOCUMENT_3) AS BIGINT) AS DISTINCT_VALUES, 'bigint' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, round_even(100.0 * (count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) / count(*), 0) AS MISSING_PERCENT, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS BIGINT) AS DISTINCT_VALUES, 'double' AS DATA_TYPE FROM apps
