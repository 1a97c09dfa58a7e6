-- Distinct non-missing values of each training feature column; above 1000 is selected.
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT NAME_CONTRACT_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_CONTRACT_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'CODE_GENDER' AS COLUMN_NAME, CAST(count(DISTINCT CODE_GENDER) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CODE_GENDER) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_OWN_CAR) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_OWN_CAR) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_OWN_REALTY) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_OWN_REALTY) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, CAST(count(DISTINCT CNT_CHILDREN) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CNT_CHILDREN) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, CAST(count(DISTINCT NAME_TYPE_SUITE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_TYPE_SUITE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT NAME_INCOME_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_INCOME_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT NAME_EDUCATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_EDUCATION_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, CAST(count(DISTINCT NAME_FAMILY_STATUS) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_FAMILY_STATUS) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT NAME_HOUSING_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT NAME_HOUSING_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(count(DISTINCT DAYS_BIRTH) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT DAYS_BIRTH) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(count(DISTINCT DAYS_EMPLOYED) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT DAYS_EMPLOYED) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(count(DISTINCT DAYS_REGISTRATION) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT DAYS_REGISTRATION) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(count(DISTINCT DAYS_ID_PUBLISH) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT DAYS_ID_PUBLISH) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_MOBIL) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_MOBIL) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_EMP_PHONE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_EMP_PHONE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_WORK_PHONE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_WORK_PHONE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_PHONE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_PHONE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_EMAIL) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_EMAIL) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT OCCUPATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT OCCUPATION_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(count(DISTINCT REGION_RATING_CLIENT) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT REGION_RATING_CLIENT) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, CAST(count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT WEEKDAY_APPR_PROCESS_START) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(count(DISTINCT HOUR_APPR_PROCESS_START) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT HOUR_APPR_PROCESS_START) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, CAST(count(DISTINCT ORGANIZATION_TYPE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT ORGANIZATION_TYPE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS COLUMN_NAME, CAST(count(DISTINCT EMERGENCYSTATE_MODE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT EMERGENCYSTATE_MODE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, CAST(count(DISTINCT DAYS_LAST_PHONE_CHANGE) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT DAYS_LAST_PHONE_CHANGE) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(count(DISTINCT FLAG_DOCUMENT_3) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT FLAG_DOCUMENT_3) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END) > 1000 AS SELECTED FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS BIGINT) AS DISTINCT_VALUES, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) > 1000 AS SELECTED FROM application_train
