-- Rows, distinct rows and repeated rows of each history table.
SELECT 'bureau' AS TABLE_NAME, CAST((SELECT count(*) FROM bureau) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS BIGINT) AS REPEATED_ROWS
UNION ALL
SELECT 'bureau_balance' AS TABLE_NAME, CAST((SELECT count(*) FROM bureau_balance) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS BIGINT) AS REPEATED_ROWS
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, CAST((SELECT count(*) FROM previous_application) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS BIGINT) AS REPEATED_ROWS
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, CAST((SELECT count(*) FROM pos_cash_balance) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS BIGINT) AS REPEATED_ROWS
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, CAST((SELECT count(*) FROM installments_payments) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS BIGINT) AS REPEATED_ROWS
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, CAST((SELECT count(*) FROM credit_card_balance) AS BIGINT) AS ROWS, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS BIGINT) AS DISTINCT_ROWS, CAST((SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS BIGINT) AS REPEATED_ROWS
