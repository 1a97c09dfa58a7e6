-- Late rows among those with known days late, and the most days late, per applicant and history table.
WITH late AS (
  SELECT 'INSTA' AS SOURCE, SK_ID_CURR, CAST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DOUBLE) AS DAYS FROM installments_payments
  UNION ALL
  SELECT 'POS' AS SOURCE, SK_ID_CURR, CAST(SK_DPD AS DOUBLE) AS DAYS FROM pos_cash_balance
  UNION ALL
  SELECT 'CREDIT' AS SOURCE, SK_ID_CURR, CAST(SK_DPD AS DOUBLE) AS DAYS FROM credit_card_balance
  UNION ALL
  SELECT 'BUREAU' AS SOURCE, SK_ID_CURR, CAST(CREDIT_DAY_OVERDUE AS DOUBLE) AS DAYS FROM bureau
), per_source AS (
  SELECT SOURCE, SK_ID_CURR, avg(CASE WHEN DAYS > 0 THEN 1.0 ELSE 0.0 END) AS SHARE, greatest(max(DAYS), 0.0) AS MOST
  FROM late WHERE DAYS IS NOT NULL AND NOT isnan(DAYS) GROUP BY SOURCE, SK_ID_CURR
), applicants AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test
)
SELECT SK_ID_CURR,
  coalesce(max(SHARE) FILTER (SOURCE = 'INSTA'), 0.0) AS INSTA_LATE_SHARE,
  coalesce(max(MOST) FILTER (SOURCE = 'INSTA'), 0.0) AS INSTA_MAX_DAYS_LATE,
  coalesce(max(SHARE) FILTER (SOURCE = 'POS'), 0.0) AS POS_LATE_SHARE,
  coalesce(max(MOST) FILTER (SOURCE = 'POS'), 0.0) AS POS_MAX_DAYS_LATE,
  coalesce(max(SHARE) FILTER (SOURCE = 'CREDIT'), 0.0) AS CREDIT_LATE_SHARE,
  coalesce(max(MOST) FILTER (SOURCE = 'CREDIT'), 0.0) AS CREDIT_MAX_DAYS_LATE,
  coalesce(max(SHARE) FILTER (SOURCE = 'BUREAU'), 0.0) AS BUREAU_LATE_SHARE,
  coalesce(max(MOST) FILTER (SOURCE = 'BUREAU'), 0.0) AS BUREAU_MAX_DAYS_LATE
FROM applicants LEFT JOIN per_source USING (SK_ID_CURR) GROUP BY SK_ID_CURR
