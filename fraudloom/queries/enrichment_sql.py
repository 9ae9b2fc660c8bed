"""DuckDB reference SQL for the enrichment queries."""

from fraudloom.queries.bank_sql import (
    CLIENT_COLUMNS,
    CURRENT,
    ENRICHED,
    HISTORY,
    OPEN_END,
    OWNERS,
    TIME_FORMAT,
    TRANSACTIONS,
    with_formatted_timestamp,
)
from fraudloom.queries.histories_sql import CLIENTS_AT_HANDOVER
from fraudloom.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS


def join_owner_as_of(query: str, time: str) -> str:
    """Build SQL that joins `query` to the card, account and client versions effective at `time`."""
    return f"""
    SELECT t.*, k.card_num IS NOT NULL AS card_known, k.account, a.valid_to, a.client,
           p.fio, p.passport_num, p.passport_valid_to, p.phone
    FROM ({query}) t
    LEFT JOIN ({HISTORY[CARDS]}) k
        ON k.card_num = t.card_num AND {time} BETWEEN k.effective_from AND k.effective_to
    LEFT JOIN ({HISTORY[ACCOUNTS]}) a
        ON a.account = k.account AND {time} BETWEEN a.effective_from AND a.effective_to
    LEFT JOIN (SELECT effective_from, effective_to, client_id, {CLIENT_COLUMNS}
               FROM ({HISTORY[CLIENTS]}) c) p
        ON p.client_id = a.client AND {time} BETWEEN p.effective_from AND p.effective_to
    """


def enrich_as_of(query: str, time: str) -> str:
    """Build SQL that enriches `query` with the card owner and terminal city as of `time`."""
    return f"""
    SELECT t.*, terminal_city FROM ({join_owner_as_of(query, time)}) t
    LEFT JOIN ({HISTORY[TERMINALS]})
        ON terminal_id = terminal AND {time} BETWEEN effective_from AND effective_to
    """


CLIENT_PROFILE = with_formatted_timestamp(
    f"SELECT client_id, {CLIENT_COLUMNS} FROM ({CLIENTS_AT_HANDOVER}) c",
    "passport_valid_to",
)

FULL_NAMES = f"SELECT client_id, fio FROM ({CLIENT_PROFILE})"

PASSPORT_EXPIRIES = (
    f"SELECT client_id, passport_num, passport_valid_to FROM ({CLIENT_PROFILE})"
)

CARD_OWNER = with_formatted_timestamp(OWNERS, "passport_valid_to")

ENRICHED_TRANSACTIONS = with_formatted_timestamp(ENRICHED, "passport_valid_to")

ENRICHED_AT_EVENT_TIME = f"""
SELECT trans_id, trans_date, card_num, terminal, account, valid_to, client, passport_num, phone,
       terminal_city
FROM ({enrich_as_of(TRANSACTIONS, "trans_date")})
"""

_CARDS_AT_BATCH_TIMESTAMPS = f"""
SELECT card_num, (batch_date + 1)::TIMESTAMP AS clock
FROM (SELECT DISTINCT card_num FROM ({HISTORY[CARDS]})),
     (SELECT batch_date FROM card_snapshots UNION SELECT batch_date FROM account_snapshots
      UNION SELECT batch_date FROM client_snapshots)
"""

_CARD_WINDOW = "PARTITION BY card_num ORDER BY clock"

CARD_OWNERSHIP_TIMELINE = f"""
WITH changes AS (
    SELECT * FROM ({join_owner_as_of(_CARDS_AT_BATCH_TIMESTAMPS, "clock")})
    QUALIFY (card_known, account, client, passport_num) IS DISTINCT FROM
        lag((card_known, account, client, passport_num)) OVER ({_CARD_WINDOW}))
SELECT card_num, clock AS effective_from,
       strftime(coalesce(lead(clock) OVER ({_CARD_WINDOW}) - INTERVAL 1 SECOND, {OPEN_END}),
                {TIME_FORMAT}) AS effective_to,
       account, client, passport_num
FROM changes QUALIFY card_known
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, {foreign_key} AS missing_key, count(*) AS n_rows FROM ({query}) r
    WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT[target]}) d WHERE d.{target.key} = r.{foreign_key})
    GROUP BY {foreign_key}
    """
    for relationship, query, foreign_key, target in (
        ("transaction_card", TRANSACTIONS, "card_num", CARDS),
        ("transaction_terminal", TRANSACTIONS, "terminal", TERMINALS),
        ("card_account", CURRENT[CARDS], "account", ACCOUNTS),
        ("account_client", CURRENT[ACCOUNTS], "client", CLIENTS),
    )
)

JOURNAL = f"""
SELECT row_number() OVER (ORDER BY trans_date, trans_id, card_num, amt, terminal) AS seq_no,
       trans_date, trans_id, card_num, amt, terminal, passport_num, terminal_city
FROM ({ENRICHED})
"""
