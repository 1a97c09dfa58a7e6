-- Yes/no flags of each applicant table as 1, 0 or NULL, from the table's own values.
WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS SPLIT, FLAG_OWN_CAR, FLAG_OWN_REALTY, EMERGENCYSTATE_MODE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test' AS SPLIT, FLAG_OWN_CAR, FLAG_OWN_REALTY, EMERGENCYSTATE_MODE FROM application_test
)
SELECT SK_ID_CURR, SPLIT,
       CAST(CASE FLAG_OWN_CAR WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS FLAG_OWN_CAR,
       CAST(CASE FLAG_OWN_REALTY WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS FLAG_OWN_REALTY,
       CAST(CASE EMERGENCYSTATE_MODE WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS EMERGENCYSTATE_MODE
FROM apps
