-- Mean of every numeric installments_payments column per applicant; 0 without history or without values.
WITH h AS (
  SELECT SK_ID_CURR,
       avg(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS m_NUM_INSTALMENT_VERSION,
       avg(NUM_INSTALMENT_NUMBER) AS m_NUM_INSTALMENT_NUMBER,
       avg(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS m_DAYS_INSTALMENT,
       avg(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) AS m_DAYS_ENTRY_PAYMENT,
       avg(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS m_AMT_INSTALMENT,
       avg(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS m_AMT_PAYMENT
  FROM installments_payments
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(h.m_NUM_INSTALMENT_VERSION, 0) AS DOUBLE) AS INSTA_NUM_INSTALMENT_VERSION,
       CAST(coalesce(h.m_NUM_INSTALMENT_NUMBER, 0) AS DOUBLE) AS INSTA_NUM_INSTALMENT_NUMBER,
       CAST(coalesce(h.m_DAYS_INSTALMENT, 0) AS DOUBLE) AS INSTA_DAYS_INSTALMENT,
       CAST(coalesce(h.m_DAYS_ENTRY_PAYMENT, 0) AS DOUBLE) AS INSTA_DAYS_ENTRY_PAYMENT,
       CAST(coalesce(h.m_AMT_INSTALMENT, 0) AS DOUBLE) AS INSTA_AMT_INSTALMENT,
       CAST(coalesce(h.m_AMT_PAYMENT, 0) AS DOUBLE) AS INSTA_AMT_PAYMENT
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
