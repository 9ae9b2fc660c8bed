-- label: Not valid or blocked passport
SELECT *
FROM enriched
WHERE oper_result = 'SUCCESS'
  AND trans_date > passport_valid_to
