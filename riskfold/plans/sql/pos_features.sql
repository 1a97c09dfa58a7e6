-- Mean of every numeric pos_cash_balance column per applicant; 0 without history or without values.
WITH h AS (
  SELECT SK_ID_CURR,
       avg(MONTHS_BALANCE) AS m_MONTHS_BALANCE,
       avg(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS m_CNT_INSTALMENT,
       avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS m_CNT_INSTALMENT_FUTURE,
       avg(SK_DPD) AS m_SK_DPD,
       avg(SK_DPD_DEF) AS m_SK_DPD_DEF
  FROM pos_cash_balance
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(h.m_MONTHS_BALANCE, 0) AS DOUBLE) AS POS_MONTHS_BALANCE,
       CAST(coalesce(h.m_CNT_INSTALMENT, 0) AS DOUBLE) AS POS_CNT_INSTALMENT,
       CAST(coalesce(h.m_CNT_INSTALMENT_FUTURE, 0) AS DOUBLE) AS POS_CNT_INSTALMENT_FUTURE,
       CAST(coalesce(h.m_SK_DPD, 0) AS DOUBLE) AS POS_SK_DPD,
       CAST(coalesce(h.m_SK_DPD_DEF, 0) AS DOUBLE) AS POS_SK_DPD_DEF
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
