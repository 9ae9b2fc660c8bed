"""The persisted fraud report table."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.clock import batch_timestamp
from fraudloom.operators.batches import batch_dates
from fraudloom.rules.base import RuleContext, Rule
from fraudloom.rules.daily import isolated_batches
from fraudloom.rules.report import STANDARD_RULES, alerts
from fraudloom.schemas import REPORT, Dimension, with_batch_date
from fraudloom.storage.scratch import scratch_scope
from fraudloom.storage.table import Table


class ReportTable:
    """Alerts partitioned by batch date. Reprocessing a batch overwrites only its partition."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        self.rules = rules
        self.table = Table(
            spark, f"{folder}/report", with_batch_date(REPORT), "batch_date"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_date")

    def append_ready(
        self,
        transactions: DataFrame,
        blacklist: DataFrame,
        histories: Mapping[Dimension, DataFrame],
    ) -> list[date]:
        """Append alerts for new dates that have both feeds. Return the dates missing a feed."""
        transaction_dates, blacklist_dates = (
            set(batch_dates(df)) for df in (transactions, blacklist)
        )
        dates = (transaction_dates & blacklist_dates) - set(self.table.batches)
        self.replace(isolated_batches(transactions, blacklist, histories, dates), dates)
        return sorted(transaction_dates ^ blacklist_dates)

    def replace(self, context: RuleContext, dates: Collection[date]) -> None:
        """Evaluate the rules on a context scoped by batch date and overwrite `dates`.

        A date with no alerts is left empty.
        """
        if dates:
            self._store(context, F.col("batch_date"), dates)

    def backfill(self, context: RuleContext, batch_date: date) -> None:
        """Evaluate the whole context as a single batch and write the alerts under `batch_date`."""
        self._store(context, F.lit(batch_date), [batch_date])

    def _store(
        self, context: RuleContext, batch_date: Column, dates: Collection[date]
    ) -> None:
        batch_columns = {
            "batch_date": batch_date,
            "report_dt": batch_timestamp(batch_date),
        }
        with scratch_scope(self.table.spark):
            alert_rows = alerts(context, self.rules).withColumns(batch_columns)
            self.table.replace(alert_rows, dates, batches=dates)
