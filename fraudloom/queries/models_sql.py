"""DuckDB reference SQL for the ML queries with deterministic results."""

from fraudloom.queries.bank_sql import ENRICHED, TRANSACTIONS, VERDICTS

AMOUNT_OUTLIERS = f"""
WITH spending AS (
    SELECT DISTINCT card_num, trans_id, trans_date, amt FROM ({TRANSACTIONS})
    WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL AND amt > 0),
medians AS (
    SELECT card_num, list_sort(list(amt))[(count(*) + 1) // 2] AS median_amt
    FROM spending GROUP BY card_num HAVING count(*) >= 20),
spreads AS (
    SELECT card_num, median_amt,
           list_sort(list(abs(amt - median_amt)))[(count(*) + 1) // 2]::DECIMAL(15, 2) AS mad
    FROM spending JOIN medians USING (card_num) GROUP BY card_num, median_amt)
SELECT *, (amt - median_amt)::DOUBLE / mad::DOUBLE AS score
FROM spending JOIN spreads USING (card_num)
WHERE mad > 0 AND amt - median_amt > 10 * mad
"""

CANDIDATE_RULES = f"""
WITH RECURSIVE cases AS (
    SELECT verdict, ['type=' || oper_type, 'device=' || terminal_type, 'city=' || terminal_city,
                     if(hour(trans_date) < 6, 'night', NULL), if(amt >= 10000, 'large', NULL),
                     if(passport_num IS NULL, 'no_passport', NULL)] AS profile
    FROM (SELECT DISTINCT * FROM ({ENRICHED})) JOIN ({VERDICTS}) USING (trans_id, trans_date)),
subsets AS (
    SELECT verdict, profile, trait AS traits, trait AS last
    FROM cases, unnest(profile) AS t(trait) WHERE trait IS NOT NULL
    UNION ALL
    SELECT verdict, profile, traits || '|' || trait, trait
    FROM subsets, unnest(profile) AS t(trait) WHERE trait > last)
SELECT traits, count(*) AS n_cases, count(*) FILTER (verdict = 1) AS n_fraud
FROM subsets GROUP BY traits HAVING n_cases >= 5 AND 2 * n_fraud >= n_cases
"""
