"""DuckDB reference SQL for the report queries."""

from fraudloom.queries.bank_sql import ENRICHED, FIRST_DELIVERIES, TRANSACTIONS
from fraudloom.queries.enrichment_sql import enrich_as_of
from fraudloom.queries.rules_sql import FLAGS, LABELS, alert_rows, with_flags

_LAST_BATCH_TIMESTAMP = "(SELECT max(batch_date) + 1 FROM card_transactions)::TIMESTAMP"
_BATCHES = "SELECT DISTINCT batch_date AS batch FROM card_transactions"


def _alerts_by_batch(transactions_sql: str, blacklist_sql: str) -> str:
    """Build SQL that evaluates all rows visible to each `batch` but alerts only on its own rows."""
    batch_timestamp_sql = "(batch + 1)::TIMESTAMP"
    flagged_sql = with_flags(
        enrich_as_of(transactions_sql, batch_timestamp_sql), blacklist_sql
    )
    reportable_sql = f"SELECT * FROM ({flagged_sql}) WHERE batch_date = batch"
    return f"SELECT DISTINCT * FROM ({alert_rows(reportable_sql, list(LABELS), f'{batch_timestamp_sql} AS report_dt')})"


def daily_report(transactions_sql: str) -> str:
    """Build report SQL that evaluates each batch in isolation, skipping those with no blacklist."""
    return _alerts_by_batch(
        f"""SELECT *, batch_date AS batch FROM ({transactions_sql})
            WHERE batch_date IN (SELECT batch_date FROM passport_blacklist)""",
        "SELECT batch_date AS batch, passport_num, entry_dt FROM passport_blacklist",
    )


RAW_ALERTS = alert_rows(FLAGS, list(LABELS))

DISTINCT_ALERTS = f"SELECT DISTINCT * FROM ({RAW_ALERTS})"

FRAUD_REPORT = f"SELECT *, {_LAST_BATCH_TIMESTAMP} AS report_dt FROM ({DISTINCT_ALERTS}) ORDER BY event_dt"

STARTER_RULE_REPORT = f"""
SELECT DISTINCT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       {_LAST_BATCH_TIMESTAMP} AS report_dt
FROM (
    SELECT *, unnest([
        CASE WHEN trans_date > valid_to THEN 'Not valid contract' END,
        CASE WHEN oper_type = 'WITHDRAW' AND amt >= 10000 AND trans_date::TIME < TIME '06:00:00'
             THEN 'Large night withdrawal' END]) AS event_type
    FROM ({ENRICHED}) WHERE oper_result = 'SUCCESS')
WHERE event_type IS NOT NULL
"""

_EDITED_FLAGS = with_flags(
    blacklist="""SELECT *, 0 AS batch FROM passport_blacklist
                 QUALIFY batch_date = max(batch_date) OVER ()""",
    hop_seconds=1800,
    probing_seconds=600,
)

RULEBOOK_REPORTS = f"""
SELECT 'standard' AS rulebook, * FROM ({FRAUD_REPORT})
UNION
SELECT 'edited', *, {_LAST_BATCH_TIMESTAMP}
FROM ({alert_rows(_EDITED_FLAGS, [rule for rule in LABELS if rule != "expired_contract"])})
"""

DAILY_FRAUD_REPORT = daily_report(TRANSACTIONS)

DAILY_REPORT_WITH_LOOKBACK = _alerts_by_batch(
    f"""SELECT * FROM ({FIRST_DELIVERIES}) JOIN ({_BATCHES})
        ON batch_date = batch OR (batch_date < batch AND trans_date >= batch - INTERVAL 1 HOUR)""",
    f"""SELECT batch, passport_num, entry_dt
        FROM passport_blacklist JOIN ({_BATCHES}) ON batch_date <= batch""",
)

REPORT_BACKFILL_DIFF = f"""
WITH backfill AS (SELECT event_dt, passport, event_type FROM ({DISTINCT_ALERTS})),
daily AS (
    SELECT event_dt, passport, event_type, min(report_dt) AS first_report_dt
    FROM ({DAILY_FRAUD_REPORT}) GROUP BY ALL)
SELECT *, 'backfill' AS found_in, NULL::TIMESTAMP AS first_report_dt
FROM (FROM backfill EXCEPT SELECT event_dt, passport, event_type FROM daily)
UNION ALL
SELECT event_dt, passport, event_type, 'daily', first_report_dt FROM daily d
WHERE NOT EXISTS (
    SELECT 1 FROM backfill b WHERE b.event_type = d.event_type
      AND b.event_dt IS NOT DISTINCT FROM d.event_dt AND b.passport IS NOT DISTINCT FROM d.passport)
"""
