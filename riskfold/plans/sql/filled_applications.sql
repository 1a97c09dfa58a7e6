-- Both tables stacked; numbers filled with 10000, text with 'N' (or '10000' where 'N' is a value).
WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS SPLIT, TARGET, * EXCLUDE (SK_ID_CURR, TARGET) FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test' AS SPLIT, CAST(NULL AS INTEGER) AS TARGET, * EXCLUDE (SK_ID_CURR) FROM application_test
)
SELECT SK_ID_CURR, SPLIT, TARGET,
       coalesce(NAME_CONTRACT_TYPE, CASE WHEN (SELECT bool_or(NAME_CONTRACT_TYPE = 'N') FROM apps) THEN '10000' ELSE 'N' END) AS NAME_CONTRACT_TYPE,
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
