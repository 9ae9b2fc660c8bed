"""DuckDB reference SQL for the shared views. Tables must be registered under their own names."""

from fraudloom.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, TERMINALS, Dimension

OPEN_END = "TIMESTAMP '2999-12-31 23:59:59'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

TRANSACTIONS = (
    "SELECT * REPLACE (rtrim(card_num, ' ') AS card_num) FROM card_transactions"
)

FIRST_DELIVERIES = f"""
SELECT * FROM ({TRANSACTIONS})
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY trans_id, trans_date)
"""

VERDICTS = """
SELECT trans_id, trans_date, is_fraud AS verdict
FROM fraud_reviews
WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL AND is_fraud IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id, trans_date ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

SNAPSHOTS = {
    TERMINALS: "SELECT * FROM terminal_snapshots",
    CARDS: """SELECT * REPLACE (rtrim(card_num, ' ') AS card_num, rtrim(account, ' ') AS account)
              FROM card_snapshots""",
    ACCOUNTS: "SELECT * REPLACE (rtrim(account, ' ') AS account) FROM account_snapshots",
    CLIENTS: "SELECT * FROM client_snapshots",
}

CLEAN_SNAPSHOTS = {dimension: f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({SNAPSHOTS[dimension]}))
    WHERE {dimension.key} IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_date, {dimension.key}) = 1
    """ for dimension in DIMENSIONS}

CURRENT = {dimension: f"""
    SELECT * EXCLUDE (batch_date) FROM ({CLEAN_SNAPSHOTS[dimension]})
    WHERE batch_date = (SELECT max(batch_date) FROM ({SNAPSHOTS[dimension]}))
    """ for dimension in DIMENSIONS}


def _build_history_sql(dimension: Dimension, inequality_op: str) -> str:
    """Build a recursive SCD Type 2 query that carries each key's open version across snapshots."""
    key = dimension.key
    has_changed = " OR ".join(
        f"s.{name} {inequality_op} o.{name}" for name in dimension.attributes
    )
    version_columns = ", ".join(
        f"CASE WHEN o.{key} IS NULL OR {has_changed} THEN s.{name} ELSE o.{name} END"
        for name in ("batch_date", *dimension.attributes)
    )
    attributes = ", ".join(dimension.attributes)
    return f"""
    WITH RECURSIVE
    days AS (
        SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS step
        FROM (SELECT DISTINCT batch_date FROM ({SNAPSHOTS[dimension]}))),
    snapshots AS (
        SELECT * FROM ({CLEAN_SNAPSHOTS[dimension]}) JOIN days USING (batch_date)
        UNION ALL BY NAME SELECT * FROM days),
    walk AS (
        SELECT step, {key}, batch_date, {attributes} FROM snapshots WHERE step = 1
        UNION ALL
        SELECT s.step, s.{key}, {version_columns}
        FROM snapshots s LEFT JOIN walk o ON o.{key} = s.{key}
        WHERE s.step = (SELECT max(step) + 1 FROM walk)),
    versions AS (
        SELECT {key}, batch_date AS opened, {attributes}, max(step) + 1 AS step
        FROM walk WHERE {key} IS NOT NULL GROUP BY ALL)
    SELECT (opened + 1)::TIMESTAMP AS effective_from,
           coalesce(batch_date + INTERVAL 86399 SECOND, {OPEN_END}) AS effective_to,
           (batch_date IS NOT NULL)::INT AS deleted_flg, {key}, {attributes}
    FROM versions LEFT JOIN days USING (step)
    """


HISTORY = {dimension: _build_history_sql(dimension, "<>") for dimension in DIMENSIONS}
NULL_SAFE_CLIENT_HISTORY = _build_history_sql(CLIENTS, "IS DISTINCT FROM")

# Client columns used for enrichment. The client table must be aliased as `c`.
CLIENT_COLUMNS = f"""
concat(c.last_name, ' ', c.first_name, ' ', c.patronymic) AS fio, c.date_of_birth, c.passport_num,
coalesce(c.passport_valid_to, {OPEN_END}) AS passport_valid_to, c.phone
"""

OWNERS = f"""
SELECT k.card_num, k.account, a.valid_to, a.client, p.* EXCLUDE (client_id)
FROM ({CURRENT[CARDS]}) k
LEFT JOIN ({CURRENT[ACCOUNTS]}) a ON a.account = k.account
LEFT JOIN (SELECT client_id, {CLIENT_COLUMNS} FROM ({CURRENT[CLIENTS]}) c) p
    ON p.client_id = a.client
"""

TRANSACTIONS_WITH_OWNERS = (
    f"SELECT * FROM ({TRANSACTIONS}) LEFT JOIN ({OWNERS}) USING (card_num)"
)

FACTS_WITH_OWNERS = (
    f"SELECT * FROM ({FIRST_DELIVERIES}) LEFT JOIN ({OWNERS}) USING (card_num)"
)

ENRICHED = f"""
SELECT * EXCLUDE (batch_date, terminal_id)
FROM ({TRANSACTIONS_WITH_OWNERS}) LEFT JOIN ({CURRENT[TERMINALS]}) ON terminal_id = terminal
"""


def with_formatted_timestamp(query: str, column: str) -> str:
    """Wrap a query to format one of its timestamp columns as a string."""
    return f"SELECT * REPLACE (strftime({column}, {TIME_FORMAT}) AS {column}) FROM ({query})"
