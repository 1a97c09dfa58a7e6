-- DAYS_EMPLOYED with the training maximum (the placeholder) blanked in both tables.
WITH s AS (SELECT max(DAYS_EMPLOYED) AS sentinel FROM application_train),
apps AS (
  SELECT SK_ID_CURR, 'train' AS SPLIT, DAYS_EMPLOYED FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test' AS SPLIT, DAYS_EMPLOYED FROM application_test
)
SELECT SK_ID_CURR, SPLIT, CAST(NULLIF(DAYS_EMPLOYED, s.sentinel) AS BIGINT) AS DAYS_EMPLOYED,
       CAST(s.sentinel AS BIGINT) AS SENTINEL
FROM apps, s
