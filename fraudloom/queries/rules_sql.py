"""DuckDB reference SQL for the rule queries."""

from fraudloom.queries.bank_sql import ENRICHED, TRANSACTIONS_WITH_OWNERS
from fraudloom.queries.enrichment_sql import ENRICHED_TRANSACTIONS

ATTEMPT_ORDER = "ORDER BY trans_date, trans_id, amt DESC NULLS LAST, oper_result"

# Maps each rule to its `event_type` label in the report.
LABELS = {
    "expired_passport": "Not valid or blocked passport",
    "blacklisted_passport": "Not valid or blocked passport",
    "expired_contract": "Not valid contract",
    "city_hop": "Different cities into 1 hour",
    "amount_probing": "Selection amount",
}

_TRACE = "trans_id, trans_date, amt, card_num, terminal, passport_num"


def with_flags(
    enriched_sql: str = f"SELECT *, 0 AS batch FROM ({ENRICHED})",
    blacklist: str = "SELECT *, 0 AS batch FROM passport_blacklist",
    hop_seconds: int = 3600,
    probing_seconds: int = 1200,
) -> str:
    """Build SQL that adds a flag per rule to enriched rows, evaluating each `batch` separately."""
    return f"""
    WITH e AS MATERIALIZED ({enriched_sql}),
    blocked AS (
        SELECT batch, trans_id, trans_date FROM e JOIN ({blacklist}) USING (batch, passport_num)
        WHERE trans_date > entry_dt),
    hops AS (
        SELECT DISTINCT a.batch, a.passport_num, a.trans_date, a.terminal_city
        FROM e a JOIN e b USING (batch, passport_num)
        WHERE a.oper_result = 'SUCCESS' AND b.oper_result = 'SUCCESS'
          AND a.terminal_city <> b.terminal_city AND b.trans_date < a.trans_date
          AND b.trans_date >= a.trans_date - INTERVAL {hop_seconds} SECOND),
    probes AS (
        SELECT batch, trans_id FROM e
        WINDOW w AS (PARTITION BY batch, passport_num {ATTEMPT_ORDER})
        QUALIFY {is_probing_match(probing_seconds)})
    SELECT *, {" OR ".join(LABELS)} AS flagged FROM (
        SELECT *,
            (oper_result = 'SUCCESS' AND trans_date > passport_valid_to) IS TRUE
                AS expired_passport,
            (oper_result = 'SUCCESS') IS TRUE AND EXISTS (
                SELECT 1 FROM blocked b
                WHERE b.batch = e.batch AND b.trans_id = e.trans_id AND b.trans_date = e.trans_date
            ) AS blacklisted_passport,
            (oper_result = 'SUCCESS' AND trans_date > valid_to) IS TRUE AS expired_contract,
            (oper_result = 'SUCCESS') IS TRUE AND EXISTS (
                SELECT 1 FROM hops h
                WHERE h.batch = e.batch AND h.passport_num = e.passport_num
                  AND h.trans_date = e.trans_date AND h.terminal_city = e.terminal_city
            ) AS city_hop,
            EXISTS (
                SELECT 1 FROM probes p WHERE p.batch = e.batch AND p.trans_id = e.trans_id
            ) AS amount_probing
        FROM e)
    """


def is_probing_match(limit_seconds: int) -> str:
    """Build a SQL predicate that checks whether a row ends a probing sequence in window `w`."""
    return f"""
    lag(oper_result, 2) OVER w <> 'SUCCESS' AND lag(oper_result) OVER w <> 'SUCCESS'
    AND oper_result = 'SUCCESS' AND lag(amt, 2) OVER w > lag(amt) OVER w AND lag(amt) OVER w > amt
    AND trans_date > lag(trans_date, 2) OVER w
    AND trans_date <= lag(trans_date, 2) OVER w + INTERVAL {limit_seconds} SECOND
    """


def alert_rows(flagged_sql: str, rule_names: list[str], extra_columns: str = "") -> str:
    """Build SQL that returns one alert per given rule and matching row."""
    return f"WITH f AS ({flagged_sql})" + " UNION ALL ".join(f"""
        SELECT trans_date AS event_dt, passport_num AS passport, fio, phone,
               '{LABELS[rule]}' AS event_type, {extra_columns}
        FROM f WHERE {rule}
        """ for rule in rule_names)


FLAGS = with_flags()

EXPIRED_PASSPORT_ALERTS = (
    f"SELECT DISTINCT * FROM ({alert_rows(FLAGS, ['expired_passport'])})"
)
BLACKLIST_ALERTS = (
    f"SELECT DISTINCT * FROM ({alert_rows(FLAGS, ['blacklisted_passport'])})"
)
EXPIRED_CONTRACT_ALERTS = (
    f"SELECT DISTINCT * FROM ({alert_rows(FLAGS, ['expired_contract'])})"
)
CITY_HOP_ALERTS = f"SELECT DISTINCT * FROM ({alert_rows(FLAGS, ['city_hop'])})"
AMOUNT_PROBING_ALERTS = (
    f"SELECT DISTINCT * FROM ({alert_rows(FLAGS, ['amount_probing'])})"
)

FLAGGED_TRANSACTIONS = (
    f"SELECT {_TRACE}, {', '.join(LABELS)} FROM ({FLAGS}) WHERE flagged"
)
BLACKLIST_HITS = f"SELECT {_TRACE} FROM ({FLAGS}) WHERE blacklisted_passport"
PROBING_HITS = f"SELECT {_TRACE} FROM ({FLAGS}) WHERE amount_probing"

SUCCESSFUL_TRANSACTIONS = (
    f"SELECT * FROM ({ENRICHED_TRANSACTIONS}) WHERE oper_result = 'SUCCESS'"
)

BLACKLIST_FLAG = f"""
SELECT trans_id, trans_date, passport_num, entry_dt,
       if(trans_date > entry_dt, 1, 0) AS passport_is_blocked
FROM ({TRANSACTIONS_WITH_OWNERS})
LEFT JOIN (SELECT DISTINCT passport_num, entry_dt FROM passport_blacklist) USING (passport_num)
"""

CITY_HOP_PAIRS = f"""
WITH visits AS (
    SELECT DISTINCT passport_num, trans_id, trans_date, terminal_city
    FROM ({ENRICHED}) WHERE oper_result = 'SUCCESS')
SELECT passport_num AS passport,
       a.trans_id AS earlier_id, a.trans_date AS earlier_dt, a.terminal_city AS earlier_city,
       b.trans_id AS later_id, b.trans_date AS later_dt, b.terminal_city AS later_city,
       (epoch_us(b.trans_date) - epoch_us(a.trans_date)) // 1000000 AS gap_seconds
FROM visits a JOIN visits b USING (passport_num)
WHERE a.terminal_city <> b.terminal_city AND a.trans_date < b.trans_date
  AND b.trans_date <= a.trans_date + INTERVAL 1 HOUR
"""

CITY_HOP_ROUTES = f"""
SELECT earlier_city, later_city, count(*) AS n_pairs,
       count(DISTINCT (passport, later_dt)) AS n_arrivals,
       count(DISTINCT passport) AS n_passports, min(gap_seconds) AS min_gap_seconds
FROM ({CITY_HOP_PAIRS}) GROUP BY ALL
"""

NEXT_TWO_TRANSACTIONS = f"""
SELECT passport_num,
       trans_id AS trans_id_1, trans_date AS date_1, amt AS amt_1, oper_result AS oper_result_1,
       lead(trans_id) OVER w AS trans_id_2, lead(trans_date) OVER w AS date_2,
       lead(amt) OVER w AS amt_2, lead(oper_result) OVER w AS oper_result_2,
       lead(trans_id, 2) OVER w AS trans_id_3, lead(trans_date, 2) OVER w AS date_3,
       lead(amt, 2) OVER w AS amt_3, lead(oper_result, 2) OVER w AS oper_result_3
FROM ({TRANSACTIONS_WITH_OWNERS})
WINDOW w AS (PARTITION BY passport_num {ATTEMPT_ORDER})
"""

ELAPSED_TIMES = f"""
SELECT passport_num, trans_id_1 AS trans_id, date_1 AS trans_date,
       date_sub('second', date_1, date_2) AS seconds_to_second,
       date_sub('second', date_1, date_3) AS seconds_to_third
FROM ({NEXT_TWO_TRANSACTIONS})
"""

PROBING_CONDITIONS = f"""
SELECT passport_num, trans_id_3 AS trans_id, date_3 AS trans_date,
       if(oper_result_1 <> 'SUCCESS' AND oper_result_2 <> 'SUCCESS' AND oper_result_3 = 'SUCCESS',
          1, 0) AS results_match,
       if(amt_1 > amt_2 AND amt_2 > amt_3, 1, 0) AS amounts_fall,
       if(date_3 > date_1 AND date_3 <= date_1 + INTERVAL 20 MINUTE, 1, 0) AS in_time
FROM ({NEXT_TWO_TRANSACTIONS}) WHERE date_3 IS NOT NULL
"""

IDENTIFIED_ATTEMPTS = f"""
SELECT DISTINCT passport_num AS passport, trans_id, trans_date, amt, oper_result
FROM ({TRANSACTIONS_WITH_OWNERS})
WHERE passport_num IS NOT NULL AND trans_id IS NOT NULL AND trans_date IS NOT NULL
"""

PROBING_RUNS = f"""
WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY passport {ATTEMPT_ORDER}) AS n
    FROM ({IDENTIFIED_ATTEMPTS})),
runs AS (
    SELECT passport, trans_id, trans_date, amt, 0::BIGINT AS n_failures, trans_date AS started_at,
           amt AS first_amt, n
    FROM attempts WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT r.passport, r.trans_id, r.trans_date, r.amt, n_failures + 1, a.trans_date, a.amt, r.n
    FROM runs r JOIN attempts a ON a.passport = r.passport AND a.n = r.n - n_failures - 1
    WHERE a.oper_result <> 'SUCCESS' AND a.amt > first_amt
      AND a.trans_date >= r.trans_date - INTERVAL 20 MINUTE)
SELECT * EXCLUDE (n) FROM runs WHERE n_failures >= 2
QUALIFY n_failures = max(n_failures) OVER (PARTITION BY passport, n)
"""
