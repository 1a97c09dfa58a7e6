-- Day offsets of training applications in years: count, mean, sample deviation, extremes, quartiles.
SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(count(y) AS BIGINT) AS COUNT, avg(y) AS MEAN, stddev_samp(y) AS STD, min(y) AS MIN, quantile_cont(y, 0.25) AS P25, quantile_cont(y, 0.5) AS P50, quantile_cont(y, 0.75) AS P75, max(y) AS MAX FROM (SELECT DAYS_BIRTH / -365.0 AS y FROM application_train)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(count(y) AS BIGINT) AS COUNT, avg(y) AS MEAN, stddev_samp(y) AS STD, min(y) AS MIN, quantile_cont(y, 0.25) AS P25, quantile_cont(y, 0.5) AS P50, quantile_cont(y, 0.75) AS P75, max(y) AS MAX FROM (SELECT DAYS_EMPLOYED / -365.0 AS y FROM application_train)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(count(y) AS BIGINT) AS COUNT, avg(y) AS MEAN, stddev_samp(y) AS STD, min(y) AS MIN, quantile_cont(y, 0.25) AS P25, quantile_cont(y, 0.5) AS P50, quantile_cont(y, 0.75) AS P75, max(y) AS MAX FROM (SELECT DAYS_REGISTRATION / -365.0 AS y FROM application_train)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(count(y) AS BIGINT) AS COUNT, avg(y) AS MEAN, stddev_samp(y) AS STD, min(y) AS MIN, quantile_cont(y, 0.25) AS P25, quantile_cont(y, 0.5) AS P50, quantile_cont(y, 0.75) AS P75, max(y) AS MAX FROM (SELECT DAYS_ID_PUBLISH / -365.0 AS y FROM application_train)
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS COLUMN_NAME, CAST(count(y) AS BIGINT) AS COUNT, avg(y) AS MEAN, stddev_samp(y) AS STD, min(y) AS MIN, quantile_cont(y, 0.25) AS P25, quantile_cont(y, 0.5) AS P50, quantile_cont(y, 0.75) AS P75, max(y) AS MAX FROM (SELECT DAYS_LAST_PHONE_CHANGE / -365.0 AS y FROM application_train)
