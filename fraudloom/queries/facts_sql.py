"""DuckDB reference SQL for the fact queries."""

from fraudloom import schemas
from fraudloom.queries.bank_sql import FIRST_DELIVERIES, TRANSACTIONS

TRANSACTION_FACTS = FIRST_DELIVERIES

BLACKLIST_FACTS = """
SELECT * FROM passport_blacklist
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY entry_dt, passport_num)
"""

UNSEEN_IN_LATEST_DELIVERY = f"""
SELECT * FROM ({FIRST_DELIVERIES})
WHERE batch_date = (SELECT max(batch_date) FROM card_transactions)
"""

CORRECTED_FACTS = f"""
SELECT DISTINCT *, min(batch_date) OVER same_key AS first_batch
FROM ({TRANSACTIONS})
WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL
WINDOW same_key AS (PARTITION BY trans_id, trans_date)
QUALIFY batch_date = max(batch_date) OVER same_key
"""

BATCH_RECONCILIATION = """
SELECT batch_date, count(*) AS n_staged, count(*) FILTER (appended) AS n_appended,
       count(*) FILTER (NOT appended) AS n_skipped,
       count(*) FILTER (trans_date::DATE < batch_date) AS n_late,
       count(*) FILTER (trans_date::DATE > batch_date) AS n_ahead,
       count(*) FILTER (trans_date IS NULL) AS n_undated,
       coalesce(sum(amt), 0)::DECIMAL(25, 2) AS amt_staged,
       coalesce(sum(amt) FILTER (appended), 0)::DECIMAL(25, 2) AS amt_appended
FROM (SELECT *, rank() OVER (PARTITION BY trans_id, trans_date ORDER BY batch_date) = 1 AS appended
      FROM card_transactions)
GROUP BY batch_date
"""

TRANSACTION_ID_CONFLICTS = f"""
SELECT trans_id, if(count(DISTINCT (trans_date, card_num)) = 1, 'corrected', 'reused') AS kind,
       count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal)) AS n_variants,
       count(*) AS n_rows, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM ({TRANSACTIONS}) WHERE trans_id IS NOT NULL
GROUP BY trans_id HAVING n_variants > 1
"""

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT batch_date, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
           max(alike) AS top_count
    FROM (SELECT *, count({name}) OVER (PARTITION BY batch_date, {name}) AS alike
          FROM ({TRANSACTIONS}))
    GROUP BY batch_date
    """ for name in schemas.TRANSACTIONS.columns)

BLACKLIST_DELIVERY_CHANGES = """
WITH days AS (
    SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM (SELECT DISTINCT batch_date FROM passport_blacklist)),
listed AS (
    SELECT batch_date, passport_num, entry_dt FROM passport_blacklist
    WHERE passport_num IS NOT NULL),
listed_before AS (
    SELECT next_date, passport_num, entry_dt FROM listed JOIN days USING (batch_date)
    WHERE next_date IS NOT NULL)
SELECT *, 'added' AS change_type FROM (FROM listed EXCEPT FROM listed_before)
UNION ALL SELECT *, 'withdrawn' FROM (FROM listed_before EXCEPT FROM listed)
"""
