-- Training-split rows dealt round-robin into three folds within each class, ordered by hash then id.
WITH h AS (
  SELECT SK_ID_CURR, TARGET,
         ('0x' || substr(md5('1:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8))::UBIGINT AS hv
  FROM application_train
)
SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET,
       CAST((row_number() OVER (PARTITION BY TARGET ORDER BY hv, SK_ID_CURR) - 1) % 3 + 1 AS INTEGER) AS FOLD
FROM h WHERE hv >= 0.2 * 4294967296
