-- Mean of every numeric previous_application column per applicant; 0 without history or without values.
WITH h AS (
  SELECT SK_ID_CURR,
       count(*) AS n_rows,
       avg(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS m_AMT_ANNUITY,
       avg(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS m_AMT_APPLICATION,
       avg(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS m_AMT_CREDIT,
       avg(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) AS m_AMT_DOWN_PAYMENT,
       avg(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS m_AMT_GOODS_PRICE,
       avg(HOUR_APPR_PROCESS_START) AS m_HOUR_APPR_PROCESS_START,
       avg(NFLAG_LAST_APPL_IN_DAY) AS m_NFLAG_LAST_APPL_IN_DAY,
       avg(CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) AS m_RATE_DOWN_PAYMENT,
       avg(DAYS_DECISION) AS m_DAYS_DECISION,
       avg(SELLERPLACE_AREA) AS m_SELLERPLACE_AREA,
       avg(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS m_CNT_PAYMENT,
       avg(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) AS m_DAYS_FIRST_DUE,
       avg(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) AS m_DAYS_TERMINATION,
       avg(CASE WHEN isnan(NFLAG_INSURED_ON_APPROVAL) THEN NULL ELSE NFLAG_INSURED_ON_APPROVAL END) AS m_NFLAG_INSURED_ON_APPROVAL
  FROM previous_application
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(h.n_rows, 0) AS BIGINT) AS PREV_APP_COUNT,
       CAST(coalesce(h.m_AMT_ANNUITY, 0) AS DOUBLE) AS PREV_AMT_ANNUITY,
       CAST(coalesce(h.m_AMT_APPLICATION, 0) AS DOUBLE) AS PREV_AMT_APPLICATION,
       CAST(coalesce(h.m_AMT_CREDIT, 0) AS DOUBLE) AS PREV_AMT_CREDIT,
       CAST(coalesce(h.m_AMT_DOWN_PAYMENT, 0) AS DOUBLE) AS PREV_AMT_DOWN_PAYMENT,
       CAST(coalesce(h.m_AMT_GOODS_PRICE, 0) AS DOUBLE) AS PREV_AMT_GOODS_PRICE,
       CAST(coalesce(h.m_HOUR_APPR_PROCESS_START, 0) AS DOUBLE) AS PREV_HOUR_APPR_PROCESS_START,
       CAST(coalesce(h.m_NFLAG_LAST_APPL_IN_DAY, 0) AS DOUBLE) AS PREV_NFLAG_LAST_APPL_IN_DAY,
       CAST(coalesce(h.m_RATE_DOWN_PAYMENT, 0) AS DOUBLE) AS PREV_RATE_DOWN_PAYMENT,
       CAST(coalesce(h.m_DAYS_DECISION, 0) AS DOUBLE) AS PREV_DAYS_DECISION,
       CAST(coalesce(h.m_SELLERPLACE_AREA, 0) AS DOUBLE) AS PREV_SELLERPLACE_AREA,
       CAST(coalesce(h.m_CNT_PAYMENT, 0) AS DOUBLE) AS PREV_CNT_PAYMENT,
       CAST(coalesce(h.m_DAYS_FIRST_DUE, 0) AS DOUBLE) AS PREV_DAYS_FIRST_DUE,
       CAST(coalesce(h.m_DAYS_TERMINATION, 0) AS DOUBLE) AS PREV_DAYS_TERMINATION,
       CAST(coalesce(h.m_NFLAG_INSURED_ON_APPROVAL, 0) AS DOUBLE) AS PREV_NFLAG_INSURED_ON_APPROVAL
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
