-- Mean of every numeric credit_card_balance column per applicant; 0 without history or without values.
WITH h AS (
  SELECT SK_ID_CURR,
       avg(MONTHS_BALANCE) AS m_MONTHS_BALANCE,
       avg(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS m_AMT_BALANCE,
       avg(AMT_CREDIT_LIMIT_ACTUAL) AS m_AMT_CREDIT_LIMIT_ACTUAL,
       avg(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) AS m_AMT_DRAWINGS_ATM_CURRENT,
       avg(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) AS m_AMT_DRAWINGS_CURRENT,
       avg(CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END) AS m_AMT_DRAWINGS_POS_CURRENT,
       avg(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) AS m_AMT_INST_MIN_REGULARITY,
       avg(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) AS m_AMT_PAYMENT_CURRENT,
       avg(CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END) AS m_AMT_PAYMENT_TOTAL_CURRENT,
       avg(CASE WHEN isnan(AMT_RECEIVABLE_PRINCIPAL) THEN NULL ELSE AMT_RECEIVABLE_PRINCIPAL END) AS m_AMT_RECEIVABLE_PRINCIPAL,
       avg(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) AS m_AMT_TOTAL_RECEIVABLE,
       avg(CNT_DRAWINGS_CURRENT) AS m_CNT_DRAWINGS_CURRENT,
       avg(CASE WHEN isnan(CNT_INSTALMENT_MATURE_CUM) THEN NULL ELSE CNT_INSTALMENT_MATURE_CUM END) AS m_CNT_INSTALMENT_MATURE_CUM,
       avg(SK_DPD) AS m_SK_DPD,
       avg(SK_DPD_DEF) AS m_SK_DPD_DEF
  FROM credit_card_balance
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(h.m_MONTHS_BALANCE, 0) AS DOUBLE) AS CREDIT_MONTHS_BALANCE,
       CAST(coalesce(h.m_AMT_BALANCE, 0) AS DOUBLE) AS CREDIT_AMT_BALANCE,
       CAST(coalesce(h.m_AMT_CREDIT_LIMIT_ACTUAL, 0) AS DOUBLE) AS CREDIT_AMT_CREDIT_LIMIT_ACTUAL,
       CAST(coalesce(h.m_AMT_DRAWINGS_ATM_CURRENT, 0) AS DOUBLE) AS CREDIT_AMT_DRAWINGS_ATM_CURRENT,
       CAST(coalesce(h.m_AMT_DRAWINGS_CURRENT, 0) AS DOUBLE) AS CREDIT_AMT_DRAWINGS_CURRENT,
       CAST(coalesce(h.m_AMT_DRAWINGS_POS_CURRENT, 0) AS DOUBLE) AS CREDIT_AMT_DRAWINGS_POS_CURRENT,
       CAST(coalesce(h.m_AMT_INST_MIN_REGULARITY, 0) AS DOUBLE) AS CREDIT_AMT_INST_MIN_REGULARITY,
       CAST(coalesce(h.m_AMT_PAYMENT_CURRENT, 0) AS DOUBLE) AS CREDIT_AMT_PAYMENT_CURRENT,
       CAST(coalesce(h.m_AMT_PAYMENT_TOTAL_CURRENT, 0) AS DOUBLE) AS CREDIT_AMT_PAYMENT_TOTAL_CURRENT,
       CAST(coalesce(h.m_AMT_RECEIVABLE_PRINCIPAL, 0) AS DOUBLE) AS CREDIT_AMT_RECEIVABLE_PRINCIPAL,
       CAST(coalesce(h.m_AMT_TOTAL_RECEIVABLE, 0) AS DOUBLE) AS CREDIT_AMT_TOTAL_RECEIVABLE,
       CAST(coalesce(h.m_CNT_DRAWINGS_CURRENT, 0) AS DOUBLE) AS CREDIT_CNT_DRAWINGS_CURRENT,
       CAST(coalesce(h.m_CNT_INSTALMENT_MATURE_CUM, 0) AS DOUBLE) AS CREDIT_CNT_INSTALMENT_MATURE_CUM,
       CAST(coalesce(h.m_SK_DPD, 0) AS DOUBLE) AS CREDIT_SK_DPD,
       CAST(coalesce(h.m_SK_DPD_DEF, 0) AS DOUBLE) AS CREDIT_SK_DPD_DEF
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
