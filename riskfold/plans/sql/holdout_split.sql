-- 80/20 split by the first eight hex digits of md5('1:<id>').
SELECT SK_ID_CURR,
       CASE WHEN ('0x' || substr(md5('1:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296
            THEN 'holdout' ELSE 'train' END AS SPLIT
FROM application_train
