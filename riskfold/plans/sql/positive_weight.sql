-- Negatives, positives and majority over minority count.
SELECT CAST(count_if(TARGET = 0) AS BIGINT) AS NEGATIVES, CAST(count_if(TARGET = 1) AS BIGINT) AS POSITIVES,
       CASE WHEN count_if(TARGET = 0) > 0 AND count_if(TARGET = 1) > 0 THEN
         CAST(greatest(count_if(TARGET = 0), count_if(TARGET = 1)) AS DOUBLE) / least(count_if(TARGET = 0), count_if(TARGET = 1)) END AS POSITIVE_WEIGHT
FROM application_train
