-- Per applicant, the mean over credits of each credit's share of months at a status.
WITH credits AS (
  SELECT SK_ID_BUREAU,
    avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS S_C,
    avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS S_X,
    avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS S_0,
    avg(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END) AS S_1,
    avg(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0.0 END) AS S_2,
    avg(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0.0 END) AS S_3,
    avg(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0.0 END) AS S_4,
    avg(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0.0 END) AS S_5
  FROM bureau_balance GROUP BY SK_ID_BUREAU
), owners AS (
  SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau
), applicants AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test
), means AS (
  SELECT SK_ID_CURR, avg(S_C) AS S_C, avg(S_X) AS S_X, avg(S_0) AS S_0, avg(S_1) AS S_1, avg(S_2) AS S_2, avg(S_3) AS S_3, avg(S_4) AS S_4, avg(S_5) AS S_5
  FROM owners JOIN credits USING (SK_ID_BUREAU) GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
  coalesce(S_C, 0.0) AS BALANCE_STATUS_C,
  coalesce(S_X, 0.0) AS BALANCE_STATUS_X,
  coalesce(S_0, 0.0) AS BALANCE_STATUS_0,
  coalesce(S_1, 0.0) AS BALANCE_STATUS_1,
  coalesce(S_2, 0.0) AS BALANCE_STATUS_2,
  coalesce(S_3, 0.0) AS BALANCE_STATUS_3,
  coalesce(S_4, 0.0) AS BALANCE_STATUS_4,
  coalesce(S_5, 0.0) AS BALANCE_STATUS_5
FROM applicants LEFT JOIN means USING (SK_ID_CURR)
