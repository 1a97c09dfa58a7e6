-- Training applications equal to another one in every column but the id (NULL = NULL, NaN = NaN).
WITH g AS (
  SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, TOTALAREA_MODE, EMERGENCYSTATE_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR, count(*) AS n FROM application_train GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.SK_ID_CURR, CAST(g.n AS BIGINT) AS GROUP_ROWS
FROM application_train a JOIN g ON a.TARGET IS NOT DISTINCT FROM g.TARGET AND a.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM g.NAME_CONTRACT_TYPE AND a.CODE_GENDER IS NOT DISTINCT FROM g.CODE_GENDER AND a.FLAG_OWN_CAR IS NOT DISTINCT FROM g.FLAG_OWN_CAR AND a.FLAG_OWN_REALTY IS NOT DISTINCT FROM g.FLAG_OWN_REALTY AND a.CNT_CHILDREN IS NOT DISTINCT FROM g.CNT_CHILDREN AND a.AMT_INCOME_TOTAL IS NOT DISTINCT FROM g.AMT_INCOME_TOTAL AND a.AMT_CREDIT IS NOT DISTINCT FROM g.AMT_CREDIT AND a.AMT_ANNUITY IS NOT DISTINCT FROM g.AMT_ANNUITY AND a.AMT_GOODS_PRICE IS NOT DISTINCT FROM g.AMT_GOODS_PRICE AND a.NAME_TYPE_SUITE IS NOT DISTINCT FROM g.NAME_TYPE_SUITE AND a.NAME_INCOME_TYPE IS NOT DISTINCT FROM g.NAME_INCOME_TYPE AND a.NAME_EDUCATION_TYPE IS NOT DISTINCT FROM g.NAME_EDUCATION_TYPE AND a.NAME_FAMILY_STATUS IS NOT DISTINCT FROM g.NAME_FAMILY_STATUS AND a.NAME_HOUSING_TYPE IS NOT DISTINCT FROM g.NAME_HOUSING_TYPE AND a.REGION_POPULATION_RELATIVE IS NOT DISTINCT FROM g.REGION_POPULATION_RELATIVE AND a.DAYS_BIRTH IS NOT DISTINCT FROM g.DAYS_BIRTH AND a.DAYS_EMPLOYED IS NOT DISTINCT FROM g.DAYS_EMPLOYED AND a.DAYS_REGISTRATION IS NOT DISTINCT FROM g.DAYS_REGISTRATION AND a.DAYS_ID_PUBLISH IS NOT DISTINCT FROM g.DAYS_ID_PUBLISH AND a.OWN_CAR_AGE IS NOT DISTINCT FROM g.OWN_CAR_AGE AND a.FLAG_MOBIL IS NOT DISTINCT FROM g.FLAG_MOBIL AND a.FLAG_EMP_PHONE IS NOT DISTINCT FROM g.FLAG_EMP_PHONE AND a.FLAG_WORK_PHONE IS NOT DISTINCT FROM g.FLAG_WORK_PHONE AND a.FLAG_PHONE IS NOT DISTINCT FROM g.FLAG_PHONE AND a.FLAG_EMAIL IS NOT DISTINCT FROM g.FLAG_EMAIL AND a.OCCUPATION_TYPE IS NOT DISTINCT FROM g.OCCUPATION_TYPE AND a.CNT_FAM_MEMBERS IS NOT DISTINCT FROM g.CNT_FAM_MEMBERS AND a.REGION_RATING_CLIENT IS NOT DISTINCT FROM g.REGION_RATING_CLIENT AND a.WEEKDAY_APPR_PROCESS_START IS NOT DISTINCT FROM g.WEEKDAY_APPR_PROCESS_START AND a.HOUR_APPR_PROCESS_START IS NOT DISTINCT FROM g.HOUR_APPR_PROCESS_START AND a.ORGANIZATION_TYPE IS NOT DISTINCT FROM g.ORGANIZATION_TYPE AND a.EXT_SOURCE_1 IS NOT DISTINCT FROM g.EXT_SOURCE_1 AND a.EXT_SOURCE_2 IS NOT DISTINCT FROM g.EXT_SOURCE_2 AND a.EXT_SOURCE_3 IS NOT DISTINCT FROM g.EXT_SOURCE_3 AND a.APARTMENTS_AVG IS NOT DISTINCT FROM g.APARTMENTS_AVG AND a.TOTALAREA_MODE IS NOT DISTINCT FROM g.TOTALAREA_MODE AND a.EMERGENCYSTATE_MODE IS NOT DISTINCT FROM g.EMERGENCYSTATE_MODE AND a.OBS_30_CNT_SOCIAL_CIRCLE IS NOT DISTINCT FROM g.OBS_30_CNT_SOCIAL_CIRCLE AND a.DEF_30_CNT_SOCIAL_CIRCLE IS NOT DISTINCT FROM g.DEF_30_CNT_SOCIAL_CIRCLE AND a.DAYS_LAST_PHONE_CHANGE IS NOT DISTINCT FROM g.DAYS_LAST_PHONE_CHANGE AND a.FLAG_DOCUMENT_3 IS NOT DISTINCT FROM g.FLAG_DOCUMENT_3 AND a.AMT_REQ_CREDIT_BUREAU_HOUR IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_HOUR AND a.AMT_REQ_CREDIT_BUREAU_DAY IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_DAY AND a.AMT_REQ_CREDIT_BUREAU_WEEK IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_WEEK AND a.AMT_REQ_CREDIT_BUREAU_MON IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_MON AND a.AMT_REQ_CREDIT_BUREAU_QRT IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_QRT AND a.AMT_REQ_CREDIT_BUREAU_YEAR IS NOT DISTINCT FROM g.AMT_REQ_CREDIT_BUREAU_YEAR
