-- Mean of every numeric bureau column per applicant; 0 without history or without values.
WITH h AS (
  SELECT SK_ID_CURR,
       avg(DAYS_CREDIT) AS m_DAYS_CREDIT,
       avg(CREDIT_DAY_OVERDUE) AS m_CREDIT_DAY_OVERDUE,
       avg(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) AS m_DAYS_CREDIT_ENDDATE,
       avg(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) AS m_DAYS_ENDDATE_FACT,
       avg(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS m_AMT_CREDIT_MAX_OVERDUE,
       avg(CNT_CREDIT_PROLONG) AS m_CNT_CREDIT_PROLONG,
       avg(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS m_AMT_CREDIT_SUM,
       avg(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS m_AMT_CREDIT_SUM_DEBT,
       avg(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END) AS m_AMT_CREDIT_SUM_LIMIT,
       avg(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS m_AMT_CREDIT_SUM_OVERDUE,
       avg(DAYS_CREDIT_UPDATE) AS m_DAYS_CREDIT_UPDATE,
       avg(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS m_AMT_ANNUITY
  FROM bureau
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(h.m_DAYS_CREDIT, 0) AS DOUBLE) AS BUREAU_DAYS_CREDIT,
       CAST(coalesce(h.m_CREDIT_DAY_OVERDUE, 0) AS DOUBLE) AS BUREAU_CREDIT_DAY_OVERDUE,
       CAST(coalesce(h.m_DAYS_CREDIT_ENDDATE, 0) AS DOUBLE) AS BUREAU_DAYS_CREDIT_ENDDATE,
       CAST(coalesce(h.m_DAYS_ENDDATE_FACT, 0) AS DOUBLE) AS BUREAU_DAYS_ENDDATE_FACT,
       CAST(coalesce(h.m_AMT_CREDIT_MAX_OVERDUE, 0) AS DOUBLE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE,
       CAST(coalesce(h.m_CNT_CREDIT_PROLONG, 0) AS DOUBLE) AS BUREAU_CNT_CREDIT_PROLONG,
       CAST(coalesce(h.m_AMT_CREDIT_SUM, 0) AS DOUBLE) AS BUREAU_AMT_CREDIT_SUM,
       CAST(coalesce(h.m_AMT_CREDIT_SUM_DEBT, 0) AS DOUBLE) AS BUREAU_AMT_CREDIT_SUM_DEBT,
       CAST(coalesce(h.m_AMT_CREDIT_SUM_LIMIT, 0) AS DOUBLE) AS BUREAU_AMT_CREDIT_SUM_LIMIT,
       CAST(coalesce(h.m_AMT_CREDIT_SUM_OVERDUE, 0) AS DOUBLE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE,
       CAST(coalesce(h.m_DAYS_CREDIT_UPDATE, 0) AS DOUBLE) AS BUREAU_DAYS_CREDIT_UPDATE,
       CAST(coalesce(h.m_AMT_ANNUITY, 0) AS DOUBLE) AS BUREAU_AMT_ANNUITY
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
