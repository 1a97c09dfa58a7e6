-- Missing cells per training column, NaN counted as missing; worst first.
WITH m AS (
  SELECT unnest([
    ('SK_ID_CURR', count(*) - count(SK_ID_CURR)),
    ('TARGET', count(*) - count(TARGET)),
    ('NAME_CONTRACT_TYPE', count(*) - count(NAME_CONTRACT_TYPE)),
    ('CODE_GENDER', count(*) - count(CODE_GENDER)),
    ('FLAG_OWN_CAR', count(*) - count(FLAG_OWN_CAR)),
    ('FLAG_OWN_REALTY', count(*) - count(FLAG_OWN_REALTY)),
    ('CNT_CHILDREN', count(*) - count(CNT_CHILDREN)),
    ('AMT_INCOME_TOTAL', count(*) - count(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)),
    ('AMT_CREDIT', count(*) - count(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)),
    ('AMT_ANNUITY', count(*) - count(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)),
    ('AMT_GOODS_PRICE', count(*) - count(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)),
    ('NAME_TYPE_SUITE', count(*) - count(NAME_TYPE_SUITE)),
    ('NAME_INCOME_TYPE', count(*) - count(NAME_INCOME_TYPE)),
    ('NAME_EDUCATION_TYPE', count(*) - count(NAME_EDUCATION_TYPE)),
    ('NAME_FAMILY_STATUS', count(*) - count(NAME_FAMILY_STATUS)),
    ('NAME_HOUSING_TYPE', count(*) - count(NAME_HOUSING_TYPE)),
    ('REGION_POPULATION_RELATIVE', count(*) - count(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)),
    ('DAYS_BIRTH', count(*) - count(DAYS_BIRTH)),
    ('DAYS_EMPLOYED', count(*) - count(DAYS_EMPLOYED)),
    ('DAYS_REGISTRATION', count(*) - count(DAYS_REGISTRATION)),
    ('DAYS_ID_PUBLISH', count(*) - count(DAYS_ID_PUBLISH)),
    ('OWN_CAR_AGE', count(*) - count(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)),
    ('FLAG_MOBIL', count(*) - count(FLAG_MOBIL)),
    ('FLAG_EMP_PHONE', count(*) - count(FLAG_EMP_PHONE)),
    ('FLAG_WORK_PHONE', count(*) - count(FLAG_WORK_PHONE)),
    ('FLAG_PHONE', count(*) - count(FLAG_PHONE)),
    ('FLAG_EMAIL', count(*) - count(FLAG_EMAIL)),
    ('OCCUPATION_TYPE', count(*) - count(OCCUPATION_TYPE)),
    ('CNT_FAM_MEMBERS', count(*) - count(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)),
    ('REGION_RATING_CLIENT', count(*) - count(REGION_RATING_CLIENT)),
    ('WEEKDAY_APPR_PROCESS_START', count(*) - count(WEEKDAY_APPR_PROCESS_START)),
    ('HOUR_APPR_PROCESS_START', count(*) - count(HOUR_APPR_PROCESS_START)),
    ('ORGANIZATION_TYPE', count(*) - count(ORGANIZATION_TYPE)),
    ('EXT_SOURCE_1', count(*) - count(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)),
    ('EXT_SOURCE_2', count(*) - count(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)),
    ('EXT_SOURCE_3', count(*) - count(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)),
    ('APARTMENTS_AVG', count(*) - count(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)),
    ('TOTALAREA_MODE', count(*) - count(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END)),
    ('EMERGENCYSTATE_MODE', count(*) - count(EMERGENCYSTATE_MODE)),
    ('OBS_30_CNT_SOCIAL_CIRCLE', count(*) - count(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END)),
    ('DEF_30_CNT_SOCIAL_CIRCLE', count(*) - count(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END)),
    ('DAYS_LAST_PHONE_CHANGE', count(*) - count(DAYS_LAST_PHONE_CHANGE)),
    ('FLAG_DOCUMENT_3', count(*) - count(FLAG_DOCUMENT_3)),
    ('AMT_REQ_CREDIT_BUREAU_HOUR', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END)),
    ('AMT_REQ_CREDIT_BUREAU_DAY', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END)),
    ('AMT_REQ_CREDIT_BUREAU_WEEK', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END)),
    ('AMT_REQ_CREDIT_BUREAU_MON', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END)),
    ('AMT_REQ_CREDIT_BUREAU_QRT', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END)),
    ('AMT_REQ_CREDIT_BUREAU_YEAR', count(*) - count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END))
  ]) AS p, count(*) AS n
  FROM application_train
)
SELECT p[1] AS COLUMN_NAME, CAST(p[2] AS BIGINT) AS MISSING_TOTAL, 100.0 * p[2] / n AS MISSING_PERCENT
FROM m ORDER BY MISSING_TOTAL DESC, COLUMN_NAME
