"""DuckDB reference SQL for the investigation queries."""

from fraudloom.queries.bank_sql import (
    CURRENT,
    NULL_SAFE_CLIENT_HISTORY,
    FACTS_WITH_OWNERS,
    OWNERS,
    TRANSACTIONS,
    VERDICTS,
)
from fraudloom.queries.reports_sql import DISTINCT_ALERTS
from fraudloom.queries.rules_sql import FLAGS, LABELS, with_flags
from fraudloom.schemas import CLIENTS

DAILY_ALERT_SUMMARY = f"""
WITH alerts AS (
    SELECT *, event_dt::DATE AS event_day,
           min(event_dt::DATE) OVER (PARTITION BY passport, event_type) AS first_day
    FROM ({DISTINCT_ALERTS}) WHERE event_dt IS NOT NULL)
SELECT event_day, event_type, count(*) AS n_alerts, count(DISTINCT passport) AS n_passports,
       count(DISTINCT passport) FILTER (event_day = first_day) AS n_new_passports,
       (SELECT count(*) FROM alerts w WHERE w.event_type = a.event_type
          AND w.event_day BETWEEN a.event_day - 6 AND a.event_day) AS n_alerts_7d
FROM alerts a GROUP BY event_day, event_type
"""

REPEAT_OFFENDERS = f"""
SELECT (row_number() OVER (ORDER BY n_labels DESC, n_alerts DESC, passport))::INT AS place, *
FROM (SELECT passport, count(DISTINCT event_type) AS n_labels, count(*) AS n_alerts,
             min(event_dt) AS first_event, max(event_dt) AS last_event
      FROM ({DISTINCT_ALERTS}) WHERE passport IS NOT NULL GROUP BY passport)
QUALIFY place <= 100
"""

ALERT_CASES = f"""
WITH gaps AS (
    SELECT *, event_dt > lag(event_dt) OVER (PARTITION BY passport ORDER BY event_dt)
                         + INTERVAL 24 HOUR AS opens
    FROM ({DISTINCT_ALERTS}) WHERE passport IS NOT NULL AND event_dt IS NOT NULL)
SELECT passport, min(event_dt) AS opened_at, max(event_dt) AS closed_at, count(*) AS n_alerts,
       string_agg(DISTINCT event_type, '|' ORDER BY event_type) AS event_types
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY event_dt) AS n
      FROM gaps)
GROUP BY passport, n
"""

RULE_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT unnest(['city_hop', 'amount_probing']) AS rule, {limit} AS limit_seconds,
           unnest([count(DISTINCT alert) FILTER (city_hop),
                   count(DISTINCT alert) FILTER (amount_probing)]) AS n_alerts,
           unnest([count(DISTINCT passport_num) FILTER (city_hop),
                   count(DISTINCT passport_num) FILTER (amount_probing)]) AS n_passports
    FROM (SELECT *, (trans_date, passport_num, fio, phone) AS alert
          FROM ({with_flags(hop_seconds=limit, probing_seconds=limit)}))
    """ for limit in (300, 600, 1200, 1800, 3600, 7200))

RULE_OVERLAP = f"""
SELECT {", ".join(LABELS)}, count(*) AS n_transactions, count(DISTINCT passport_num) AS n_passports,
       coalesce(sum(amt), 0)::DECIMAL(25, 2) AS total_amt
FROM ({FLAGS}) WHERE flagged GROUP BY ALL
"""

RULE_PRECISION = f"""
WITH assessed AS (
    SELECT *, (trans_id, trans_date) AS id
    FROM ({FLAGS}) LEFT JOIN ({VERDICTS}) USING (trans_id, trans_date)
    WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(DISTINCT id) FILTER ({flag}) AS n_flagged,
           count(DISTINCT id) FILTER ({flag} AND verdict IS NOT NULL) AS n_reviewed,
           count(DISTINCT id) FILTER ({flag} AND verdict = 1) AS n_fraud,
           n_fraud / nullif(n_reviewed, 0) AS precision,
           n_fraud / nullif(count(DISTINCT id) FILTER (verdict = 1), 0) AS recall
    FROM assessed
    """ for rule, flag in ({name: name for name in LABELS} | {"any": "flagged"}).items()
)

TERMINAL_RISK_RANKING = f"""
SELECT terminal_city,
       (row_number() OVER (PARTITION BY terminal_city
                           ORDER BY flagged_share DESC, n_flagged DESC, terminal))::INT AS place,
       * EXCLUDE (terminal_city)
FROM (SELECT terminal_city, terminal, count(*) AS n_transactions,
             count(*) FILTER (flagged) AS n_flagged, n_flagged / n_transactions AS flagged_share
      FROM ({FLAGS}) WHERE terminal_city IS NOT NULL
      GROUP BY terminal_city, terminal HAVING n_transactions >= 20 AND n_flagged > 0)
QUALIFY place <= 10
"""

FRAUD_EXPOSURE_ROLLUP = f"""
SELECT CASE grouping(terminal_city, terminal_type)
           WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       terminal_city, terminal_type, count(*) AS n_transactions,
       coalesce(sum(amt), 0)::DECIMAL(25, 2) AS total_amt, count(*) FILTER (flagged) AS n_flagged,
       coalesce(sum(amt) FILTER (flagged), 0)::DECIMAL(25, 2) AS flagged_amt
FROM ({FLAGS}) WHERE oper_result = 'SUCCESS'
GROUP BY ROLLUP (terminal_city, terminal_type)
"""

_DEFRAUDED_CARDS = f"""
SELECT card_num, min(trans_date) AS fraud_at
FROM ({TRANSACTIONS}) JOIN ({VERDICTS}) USING (trans_id, trans_date)
WHERE verdict = 1 GROUP BY card_num
"""

COMMON_PURCHASE_POINTS = f"""
SELECT terminal,
       count(DISTINCT card_num)
           FILTER (trans_date < fraud_at AND trans_date >= fraud_at - INTERVAL 72 HOUR)
           AS n_victims,
       count(DISTINCT card_num) AS n_cards, n_victims / n_cards AS victim_share
FROM ({TRANSACTIONS}) LEFT JOIN ({_DEFRAUDED_CARDS}) USING (card_num)
WHERE terminal IS NOT NULL GROUP BY terminal HAVING n_victims >= 3
"""

_RISK_ITERATIONS = ",".join(f"""
    terminals_{n} AS MATERIALIZED (
        SELECT terminal, avg(score) AS score
        FROM edges JOIN cards_{n - 1} USING (card_num) GROUP BY terminal),
    cards_{n} AS MATERIALIZED (
        SELECT card_num, 0.15 * prior + 0.85 * avg(score) AS score
        FROM edges JOIN terminals_{n} USING (terminal) GROUP BY card_num, prior)
    """ for n in range(1, 11))

TERMINAL_RISK_PROPAGATION = f"""
WITH edges AS (
    SELECT DISTINCT card_num, terminal, (fraud_at IS NOT NULL)::DOUBLE AS prior
    FROM ({TRANSACTIONS}) LEFT JOIN ({_DEFRAUDED_CARDS}) USING (card_num)
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
cards_0 AS (SELECT DISTINCT card_num, prior AS score FROM edges),
{_RISK_ITERATIONS}
SELECT 'card' AS node_type, card_num AS node_id, score FROM cards_10
UNION ALL SELECT 'terminal', terminal, score FROM terminals_10
"""

CARD_VELOCITY = f"""
SELECT DISTINCT card_num, trans_date, count(*) OVER last_hour AS n_hour,
       count(*) FILTER (oper_result <> 'SUCCESS') OVER last_hour AS n_failed_hour,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER last_day, 0)::DECIMAL(25, 2)
           AS amt_day,
       count(DISTINCT terminal) OVER last_day AS n_terminals_day
FROM (SELECT DISTINCT * EXCLUDE (batch_date) FROM ({TRANSACTIONS}))
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       last_day AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 24 HOUR PRECEDING)
"""

RETROACTIVE_BLACKLIST_HITS = f"""
SELECT DISTINCT *, (known_on - batch_date)::INT AS days_late
FROM (SELECT trans_id, trans_date, card_num, amt, passport_num AS passport, batch_date,
             (SELECT min(b.batch_date) FROM passport_blacklist b
              WHERE b.passport_num = t.passport_num AND entry_dt < trans_date) AS known_on
      FROM ({FACTS_WITH_OWNERS}) t WHERE oper_result = 'SUCCESS')
WHERE known_on > batch_date
"""

SPEND_AFTER_CLIENT_CHANGE = f"""
WITH history AS ({NULL_SAFE_CLIENT_HISTORY}),
changes AS (
    SELECT client_id, b.effective_from AS changed_at,
           a.phone IS DISTINCT FROM b.phone AS phone_changed,
           a.passport_num IS DISTINCT FROM b.passport_num AS passport_changed
    FROM history a JOIN history b USING (client_id)
    WHERE b.effective_from = a.effective_to + INTERVAL 1 SECOND
      AND (phone_changed OR passport_changed))
SELECT c.*, count(oper_result) AS n_transactions, coalesce(sum(amt), 0)::DECIMAL(25, 2) AS total_amt
FROM changes c LEFT JOIN (SELECT * FROM ({FACTS_WITH_OWNERS}) WHERE oper_result = 'SUCCESS')
    ON client = client_id
   AND trans_date >= changed_at AND trans_date < changed_at + INTERVAL 48 HOUR
GROUP BY ALL
"""

EXPIRY_WATCHLIST = f"""
SELECT card_num, document, expires_at, fio, phone,
       (SELECT max(trans_date) FROM ({TRANSACTIONS}) t
        WHERE t.card_num = p.card_num AND oper_result = 'SUCCESS') AS last_success
FROM (SELECT *, unnest(['contract', 'passport']) AS document,
             unnest([valid_to, passport_valid_to]) AS expires_at FROM ({OWNERS})) p
WHERE expires_at::DATE - (SELECT max(batch_date) FROM card_snapshots) BETWEEN 1 AND 30
"""

SHARED_PASSPORTS = f"""
SELECT passport_num, count(*) AS n_clients, min(client_id) AS first_client,
       count(DISTINCT (last_name, first_name, patronymic, date_of_birth)) AS n_identities,
       (SELECT count(*) FROM ({OWNERS}) o WHERE o.passport_num = holders.passport_num) AS n_cards
FROM ({CURRENT[CLIENTS]}) holders WHERE passport_num IS NOT NULL
GROUP BY passport_num HAVING count(*) > 1
"""

_CLIENT_LINKS = """
records AS (
    SELECT DISTINCT client_id, passport_num, nullif(phone, '+0 000 000-00-00') AS phone
    FROM client_snapshots WHERE client_id IS NOT NULL),
links AS (
    SELECT DISTINCT * FROM (
        SELECT a.client_id, b.client_id AS other FROM records a JOIN records b USING (passport_num)
        UNION ALL SELECT a.client_id, b.client_id FROM records a JOIN records b USING (phone))),
reach AS (
    SELECT DISTINCT client_id, client_id AS origin FROM records
    UNION SELECT other, origin FROM reach JOIN links USING (client_id)),
rings AS (
    SELECT client_id, min(origin) AS ring_id, count(*) AS ring_size FROM reach GROUP BY client_id)
"""

LINKED_CLIENT_RINGS = f"WITH RECURSIVE {_CLIENT_LINKS} SELECT * FROM rings"

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_CLIENT_LINKS},
walks AS (
    SELECT client_id, 0 AS distance, client_id AS nearest_listed FROM records
    WHERE passport_num IN (SELECT passport_num FROM passport_blacklist)
    UNION
    SELECT other, distance + 1, nearest_listed
    FROM walks JOIN links USING (client_id) JOIN rings USING (client_id) WHERE distance < ring_size)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY distance, nearest_listed) = 1
"""
