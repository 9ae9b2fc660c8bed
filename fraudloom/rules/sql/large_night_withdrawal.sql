-- label: Large night withdrawal
SELECT *
FROM enriched
WHERE oper_result = 'SUCCESS'
  AND oper_type = 'WITHDRAW'
  AND amt >= 10000
  AND hour(trans_date) < 6
