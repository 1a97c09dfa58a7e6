-- Encoded column names of each applicant table encoded on its own, and which both share.
WITH tr AS (
  SELECT 'SK_ID_CURR' AS COLUMN_NAME
  UNION ALL
  SELECT 'TARGET' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME
  UNION ALL
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME
  UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS COLUMN_NAME
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME
  UNION ALL
  SELECT 'NAME_CONTRACT_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_CONTRACT_TYPE AS LEVEL FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'CODE_GENDER_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT CODE_GENDER AS LEVEL FROM application_train WHERE CODE_GENDER IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_TYPE_SUITE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_TYPE_SUITE AS LEVEL FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_INCOME_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_INCOME_TYPE AS LEVEL FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS LEVEL FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS LEVEL FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_HOUSING_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_HOUSING_TYPE AS LEVEL FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'OCCUPATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT OCCUPATION_TYPE AS LEVEL FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS LEVEL FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'ORGANIZATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT ORGANIZATION_TYPE AS LEVEL FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL)) WHERE r > 1
), te AS (
  SELECT 'SK_ID_CURR' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME
  UNION ALL
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_MOBIL' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_EMP_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_PHONE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_EMAIL' AS COLUMN_NAME
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME
  UNION ALL
  SELECT 'APARTMENTS_AVG' AS COLUMN_NAME
  UNION ALL
  SELECT 'TOTALAREA_MODE' AS COLUMN_NAME
  UNION ALL
  SELECT 'EMERGENCYSTATE_MODE' AS COLUMN_NAME
  UNION ALL
  SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS COLUMN_NAME
  UNION ALL
  SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS COLUMN_NAME
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME
  UNION ALL
  SELECT 'NAME_CONTRACT_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_CONTRACT_TYPE AS LEVEL FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'CODE_GENDER_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT CODE_GENDER AS LEVEL FROM application_test WHERE CODE_GENDER IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_TYPE_SUITE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_TYPE_SUITE AS LEVEL FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_INCOME_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_INCOME_TYPE AS LEVEL FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS LEVEL FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS LEVEL FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'NAME_HOUSING_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT NAME_HOUSING_TYPE AS LEVEL FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'OCCUPATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT OCCUPATION_TYPE AS LEVEL FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS LEVEL FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) WHERE r > 1
  UNION ALL
  SELECT 'ORGANIZATION_TYPE_' || LEVEL FROM (SELECT LEVEL, row_number() OVER (ORDER BY LEVEL COLLATE "binary") AS r FROM (SELECT DISTINCT ORGANIZATION_TYPE AS LEVEL FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL)) WHERE r > 1
), allnames AS (SELECT COLUMN_NAME FROM tr UNION SELECT COLUMN_NAME FROM te)
SELECT a.COLUMN_NAME,
       a.COLUMN_NAME IN (SELECT COLUMN_NAME FROM tr) AS IN_TRAIN,
       a.COLUMN_NAME IN (SELECT COLUMN_NAME FROM te) AS IN_TEST,
       (a.COLUMN_NAME IN (SELECT COLUMN_NAME FROM tr) AND a.COLUMN_NAME IN (SELECT COLUMN_NAME FROM te)) OR a.COLUMN_NAME = 'TARGET' AS KEPT
FROM allnames a
