-- label: Not valid contract
SELECT *
FROM enriched
WHERE oper_result = 'SUCCESS'
  AND trans_date > valid_to
