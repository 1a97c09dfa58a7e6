-- Share of each applicant's previous_application rows at each level of each string column;
-- rows with a NULL level stay in the denominator.
WITH long AS (
  SELECT SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, NAME_CONTRACT_TYPE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, WEEKDAY_APPR_PROCESS_START AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'FLAG_LAST_APPL_PER_CONTRACT' AS COLUMN_NAME, FLAG_LAST_APPL_PER_CONTRACT AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_CASH_LOAN_PURPOSE' AS COLUMN_NAME, NAME_CASH_LOAN_PURPOSE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_CONTRACT_STATUS' AS COLUMN_NAME, NAME_CONTRACT_STATUS AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_PAYMENT_TYPE' AS COLUMN_NAME, NAME_PAYMENT_TYPE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'CODE_REJECT_REASON' AS COLUMN_NAME, CODE_REJECT_REASON AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_CLIENT_TYPE' AS COLUMN_NAME, NAME_CLIENT_TYPE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_GOODS_CATEGORY' AS COLUMN_NAME, NAME_GOODS_CATEGORY AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_PORTFOLIO' AS COLUMN_NAME, NAME_PORTFOLIO AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_PRODUCT_TYPE' AS COLUMN_NAME, NAME_PRODUCT_TYPE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'CHANNEL_TYPE' AS COLUMN_NAME, CHANNEL_TYPE AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_SELLER_INDUSTRY' AS COLUMN_NAME, NAME_SELLER_INDUSTRY AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'NAME_YIELD_GROUP' AS COLUMN_NAME, NAME_YIELD_GROUP AS LEVEL FROM previous_application
  UNION ALL
  SELECT SK_ID_CURR, 'PRODUCT_COMBINATION' AS COLUMN_NAME, PRODUCT_COMBINATION AS LEVEL FROM previous_application
), counts AS (
  SELECT SK_ID_CURR, COLUMN_NAME, LEVEL, count(*) AS n
  FROM long GROUP BY SK_ID_CURR, COLUMN_NAME, LEVEL
), totals AS (
  SELECT SK_ID_CURR, COLUMN_NAME, sum(n) AS total FROM counts GROUP BY SK_ID_CURR, COLUMN_NAME
)
SELECT c.SK_ID_CURR, c.COLUMN_NAME, c.LEVEL, CAST(c.n AS DOUBLE) / t.total AS SHARE
FROM counts c JOIN totals t ON c.SK_ID_CURR = t.SK_ID_CURR AND c.COLUMN_NAME = t.COLUMN_NAME
WHERE c.LEVEL IS NOT NULL
