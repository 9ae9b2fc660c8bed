"""DuckDB reference SQL for the final results of the streaming queries."""

from fraudloom.queries.bank_sql import (
    HISTORY,
    TRANSACTIONS_WITH_OWNERS,
    TRANSACTIONS,
    with_formatted_timestamp,
)
from fraudloom.queries.feeds_sql import FEED_CATALOG, PARSED_LINES
from fraudloom.queries.rules_sql import (
    ATTEMPT_ORDER,
    FLAGS,
    IDENTIFIED_ATTEMPTS,
    alert_rows,
    is_probing_match,
)
from fraudloom.schemas import CARDS

CONTROL_TOTALS = f"""
SELECT c.folder, c.batch_date, count(line) - count(reason) AS n_loaded, count(reason) AS n_rejected,
       coalesce(sum(amt) FILTER (reason IS NULL), 0)::DECIMAL(25, 2) AS total_amt,
       max(trans_date) FILTER (reason IS NULL) AS last_event
FROM ({FEED_CATALOG}) c LEFT JOIN ({PARSED_LINES}) USING (path)
WHERE feed = 'transactions' GROUP BY ALL
"""

UNIQUE_FACTS = f"""
SELECT * FROM ({TRANSACTIONS}) WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id, trans_date
    ORDER BY batch_date, amt NULLS FIRST, card_num NULLS FIRST, oper_type NULLS FIRST,
             oper_result NULLS FIRST, terminal NULLS FIRST) = 1
"""

CARD_HISTORY = with_formatted_timestamp(HISTORY[CARDS], "effective_to")

EXPIRY_ALERTS = f"""
SELECT DISTINCT * FROM ({alert_rows(FLAGS, ["expired_passport", "expired_contract"])})
"""

BLACKLIST_MATCHES = f"""
SELECT trans_id, trans_date, card_num, passport_num AS passport, min(entry_dt) AS blocked_since
FROM ({TRANSACTIONS_WITH_OWNERS}) JOIN passport_blacklist USING (passport_num)
WHERE oper_result = 'SUCCESS' AND trans_id IS NOT NULL AND trans_date > entry_dt
GROUP BY ALL
"""

PROBING_MATCHES = f"""
SELECT passport, trans_id, trans_date, amt, lag(trans_date, 2) OVER w AS started_at
FROM ({IDENTIFIED_ATTEMPTS})
WINDOW w AS (PARTITION BY passport {ATTEMPT_ORDER})
QUALIFY {is_probing_match(1200)}
"""

DECLINE_BURSTS = """
SELECT terminal, window_start, window_start + INTERVAL 20 MINUTE AS window_end,
       count(*) AS n_transactions, count(*) FILTER (oper_result <> 'SUCCESS') AS n_failed,
       coalesce(sum(amt) FILTER (oper_result <> 'SUCCESS'), 0)::DECIMAL(25, 2) AS failed_amt
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10]))
                AS window_start
      FROM card_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY terminal, window_start HAVING n_failed >= 3
"""

CARD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
                           + INTERVAL 20 MINUTE AS opens
    FROM ({TRANSACTIONS}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)
SELECT card_num, min(trans_date) AS started_at, max(trans_date) AS ended_at,
       count(*) AS n_transactions, count(*) FILTER (oper_result <> 'SUCCESS') AS n_failed,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(25, 2) AS success_amt
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS n
      FROM gaps)
GROUP BY card_num, n
"""
