"""DuckDB reference SQL for the history queries."""

from fraudloom.queries.bank_sql import (
    CLEAN_SNAPSHOTS,
    CURRENT,
    HISTORY,
    NULL_SAFE_CLIENT_HISTORY,
    OPEN_END,
    SNAPSHOTS,
    TIME_FORMAT,
    with_formatted_timestamp,
)
from fraudloom.schemas import ACCOUNTS, CLIENTS, DIMENSIONS, TERMINALS, TIME

_CLIENT = ", ".join(CLIENTS.columns)
_FIRST_BATCH_TIMESTAMP = "(SELECT min(batch_date) + 1 FROM client_snapshots)::TIMESTAMP"


def _column_as_string(alias: str, column: str) -> str:
    is_timestamp = CLIENTS.schema[column].dataType == TIME
    return (
        f"strftime({alias}.{column}, {TIME_FORMAT})"
        if is_timestamp
        else f"{alias}.{column}"
    )


DIMENSION_VERSIONS = " UNION ALL ".join(f"""
    SELECT '{dimension.name}' AS dimension, {dimension.key} AS dim_key, effective_from,
           strftime(effective_to, {TIME_FORMAT}) AS effective_to, deleted_flg
    FROM ({HISTORY[dimension]})
    """ for dimension in DIMENSIONS)

TERMINAL_HISTORY = with_formatted_timestamp(HISTORY[TERMINALS], "effective_to")

CLIENT_HISTORY_NULL_SAFE = with_formatted_timestamp(
    NULL_SAFE_CLIENT_HISTORY, "effective_to"
)

FIRST_ACCOUNT_VERSIONS = f"""
SELECT (batch_date + 1)::TIMESTAMP AS effective_from, '2999-12-31 23:59:59' AS effective_to,
       0 AS deleted_flg, account, valid_to, client
FROM ({CLEAN_SNAPSHOTS[ACCOUNTS]})
WHERE batch_date = (SELECT min(batch_date) FROM account_snapshots)
"""

CURRENT_CLIENTS = f"SELECT {_CLIENT} FROM prior_client_history WHERE deleted_flg = 0"

CLIENTS_AT_HANDOVER = f"""
{CURRENT_CLIENTS} AND TIMESTAMP '2023-12-20' BETWEEN effective_from AND effective_to
"""

_FIRST_SNAPSHOT = f"""
SELECT {_CLIENT} FROM ({CLEAN_SNAPSHOTS[CLIENTS]})
WHERE batch_date = (SELECT min(batch_date) FROM client_snapshots)
"""

NEW_CLIENTS = (
    f"SELECT * FROM ({_FIRST_SNAPSHOT}) ANTI JOIN ({CURRENT_CLIENTS}) USING (client_id)"
)

CHANGED_CLIENTS = f"""
SELECT DISTINCT s.* FROM ({_FIRST_SNAPSHOT}) s JOIN ({CURRENT_CLIENTS}) h USING (client_id)
WHERE {" OR ".join(f"s.{name} <> h.{name}" for name in CLIENTS.attributes)}
"""

DELETED_CLIENTS = f"""
SELECT * FROM ({CURRENT_CLIENTS}) ANTI JOIN ({_FIRST_SNAPSHOT}) USING (client_id)
WHERE client_id IS NOT NULL
"""

SNAPSHOT_DIFF = f"""
SELECT 'new' AS change_type, * FROM ({NEW_CLIENTS})
UNION ALL BY NAME SELECT 'changed' AS change_type, * FROM ({CHANGED_CLIENTS})
UNION ALL BY NAME SELECT DISTINCT 'deleted' AS change_type, client_id FROM ({DELETED_CLIENTS})
"""

KEYS_TO_CLOSE = f"""
SELECT client_id FROM ({CHANGED_CLIENTS}) UNION SELECT client_id FROM ({DELETED_CLIENTS})
"""

ROWS_TO_OPEN = f"({NEW_CLIENTS}) UNION ({CHANGED_CLIENTS})"

HISTORY_AFTER_CLOSING = f"""
SELECT effective_from,
       strftime(if(closes, {_FIRST_BATCH_TIMESTAMP} - INTERVAL 1 SECOND, effective_to), {TIME_FORMAT})
           AS effective_to,
       if(closes, 1, deleted_flg) AS deleted_flg, {_CLIENT}
FROM (SELECT *, client_id IN ({KEYS_TO_CLOSE})
                AND (deleted_flg = 0 OR effective_to = {OPEN_END}) AS closes
      FROM prior_client_history)
"""

OPENED_VERSIONS = f"""
SELECT {_FIRST_BATCH_TIMESTAMP} AS effective_from, '2999-12-31 23:59:59' AS effective_to, 0 AS deleted_flg, *
FROM ({ROWS_TO_OPEN})
"""

MERGED_HISTORY = f"{HISTORY_AFTER_CLOSING} UNION ALL {OPENED_VERSIONS}"

RUN_TIMESTAMPS = """
SELECT DISTINCT batch_date, batch_date + INTERVAL 24 HOUR AS opens_at,
       batch_date + TIME '23:59:59' AS closes_at
FROM client_snapshots
"""

CLIENTS_AS_OF = f"""
SELECT DISTINCT as_of, {_CLIENT}
FROM prior_client_history
JOIN range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 3 MONTH) AS quarters(as_of)
    ON as_of BETWEEN effective_from AND effective_to
WHERE client_id IS NOT NULL
"""

SNAPSHOT_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{dimension.name}' AS dimension, batch_date, {dimension.key} AS dim_key,
           CASE WHEN {dimension.key} IS NULL THEN 'null_key'
                WHEN count(DISTINCT s) > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
           count(*) AS n_rows, count(DISTINCT s) AS n_distinct
    FROM ({SNAPSHOTS[dimension]}) s
    GROUP BY batch_date, {dimension.key} HAVING {dimension.key} IS NULL OR count(*) > 1
    """ for dimension in DIMENSIONS)

MISSED_NULL_CHANGES = f"""
WITH h AS ({HISTORY[CLIENTS]}), s AS ({CURRENT[CLIENTS]})
""" + " UNION ALL ".join(
    f"""
    SELECT client_id, '{name}' AS column_name, {_column_as_string("h", name)} AS history_value,
           {_column_as_string("s", name)} AS source_value, effective_from
    FROM h JOIN s USING (client_id)
    WHERE deleted_flg = 0 AND (h.{name} IS NULL) <> (s.{name} IS NULL)
    """ for name in CLIENTS.attributes
)

HISTORY_INTEGRITY_AUDIT = f"""
WITH h AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM prior_client_history),
keyed AS (SELECT * FROM h WHERE client_id IS NOT NULL),
ranges AS (SELECT * FROM keyed WHERE effective_from <= effective_to)
SELECT client_id, problem, count(*) AS n_versions
FROM (
    SELECT client_id, 'null_key' AS problem FROM h WHERE client_id IS NULL
    UNION ALL SELECT client_id, 'many_current' FROM keyed WHERE deleted_flg = 0
        QUALIFY count(*) OVER (PARTITION BY client_id) > 1
    UNION ALL SELECT client_id, 'flag_mismatch' FROM keyed
        WHERE (deleted_flg = 0) <> (effective_to = {OPEN_END})
    UNION ALL SELECT client_id, 'inverted' FROM keyed WHERE effective_to < effective_from
    UNION ALL SELECT client_id, 'overlap' FROM ranges a WHERE EXISTS (
        SELECT 1 FROM ranges b WHERE b.client_id = a.client_id AND b.n <> a.n
          AND b.effective_from <= a.effective_to AND a.effective_from <= b.effective_to))
GROUP BY ALL
"""

HISTORY_CHANGE_LOG = """
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY effective_from) AS n
    FROM (SELECT * FROM (SELECT DISTINCT * FROM prior_client_history WHERE client_id IS NOT NULL)
          QUALIFY count(*) OVER (PARTITION BY client_id, effective_from) = 1))
""" + " UNION ALL ".join(
    f"""
    SELECT b.client_id, b.effective_from AS changed_at, '{name}' AS column_name,
           {_column_as_string("a", name)} AS old_value, {_column_as_string("b", name)} AS new_value
    FROM versions a JOIN versions b ON b.client_id = a.client_id AND b.n = a.n + 1
    WHERE a.{name} IS DISTINCT FROM b.{name}
    """ for name in CLIENTS.attributes
)

HISTORY_COMPACTION = f"""
WITH ranges AS (
    SELECT *, struct_pack({_CLIENT}) AS content FROM prior_client_history
    WHERE client_id IS NOT NULL AND effective_from <= effective_to),
starts AS (
    SELECT DISTINCT content, effective_from AS chain FROM ranges a WHERE NOT EXISTS (
        SELECT 1 FROM ranges b
        WHERE b.content IS NOT DISTINCT FROM a.content AND b.effective_from < a.effective_from
          AND b.effective_to + INTERVAL 1 SECOND >= a.effective_from))
SELECT chain AS effective_from, strftime(max(effective_to), {TIME_FORMAT}) AS effective_to,
       min(deleted_flg) AS deleted_flg, {_CLIENT}, count(*) AS n_merged
FROM (SELECT *, (SELECT max(chain) FROM starts s
                 WHERE s.content IS NOT DISTINCT FROM r.content
                   AND chain <= effective_from) AS chain
      FROM ranges r)
GROUP BY chain, {_CLIENT}
"""

REPAIRED_HISTORY = f"""
WITH whole AS (
    SELECT * REPLACE (date_trunc('second', effective_from) AS effective_from,
                      date_trunc('second', effective_to) AS effective_to)
    FROM prior_client_history),
kept AS (
    SELECT * FROM whole WHERE client_id IS NOT NULL AND effective_from <= effective_to
    QUALIFY 1 = row_number() OVER (PARTITION BY client_id, effective_from
                                   ORDER BY effective_to DESC, deleted_flg, {_CLIENT})),
ended AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from) AS next,
           if(effective_to >= next, next - INTERVAL 1 SECOND, effective_to) AS new_end,
           if(new_end = {OPEN_END}, 0, 1) AS new_flag
    FROM kept)
SELECT effective_from, strftime(new_end, {TIME_FORMAT}) AS effective_to, new_flag AS deleted_flg,
       {_CLIENT}, new_end <> ended.effective_to OR new_flag <> ended.deleted_flg AS repaired
FROM ended
"""
