-- Training applications per label value and their share, largest class first.
SELECT CAST(TARGET AS INTEGER) AS TARGET, CAST(count(*) AS BIGINT) AS ROWS,
       count(*) / sum(count(*)) OVER () AS SHARE
FROM application_train GROUP BY TARGET ORDER BY ROWS DESC, TARGET
