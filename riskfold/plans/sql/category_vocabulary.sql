-- Training levels of each string column (flags excluded), ranked by code point; first dropped.
WITH tr AS (
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, NAME_CONTRACT_TYPE AS LEVEL FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION
  SELECT 'CODE_GENDER' AS COLUMN_NAME, CODE_GENDER AS LEVEL FROM application_train WHERE CODE_GENDER IS NOT NULL
  UNION
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, NAME_TYPE_SUITE AS LEVEL FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, NAME_INCOME_TYPE AS LEVEL FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, NAME_EDUCATION_TYPE AS LEVEL FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, NAME_FAMILY_STATUS AS LEVEL FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, NAME_HOUSING_TYPE AS LEVEL FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, OCCUPATION_TYPE AS LEVEL FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL
  UNION
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, WEEKDAY_APPR_PROCESS_START AS LEVEL FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, ORGANIZATION_TYPE AS LEVEL FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL
), te AS (
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, NAME_CONTRACT_TYPE AS LEVEL FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION
  SELECT 'CODE_GENDER' AS COLUMN_NAME, CODE_GENDER AS LEVEL FROM application_test WHERE CODE_GENDER IS NOT NULL
  UNION
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, NAME_TYPE_SUITE AS LEVEL FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, NAME_INCOME_TYPE AS LEVEL FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, NAME_EDUCATION_TYPE AS LEVEL FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, NAME_FAMILY_STATUS AS LEVEL FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, NAME_HOUSING_TYPE AS LEVEL FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, OCCUPATION_TYPE AS LEVEL FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL
  UNION
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, WEEKDAY_APPR_PROCESS_START AS LEVEL FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, ORGANIZATION_TYPE AS LEVEL FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL
)
SELECT tr.COLUMN_NAME, tr.LEVEL,
       CAST(row_number() OVER (PARTITION BY tr.COLUMN_NAME ORDER BY tr.LEVEL COLLATE "binary") AS INTEGER) AS LEVEL_RANK,
       row_number() OVER (PARTITION BY tr.COLUMN_NAME ORDER BY tr.LEVEL COLLATE "binary") = 1 AS DROPPED,
       te.LEVEL IS NOT NULL AS IN_TEST
FROM tr LEFT JOIN te ON tr.COLUMN_NAME = te.COLUMN_NAME AND tr.LEVEL = te.LEVEL
