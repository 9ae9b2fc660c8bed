"""Replay stored batches through a streaming job in arrival order, e.g. for a backfill."""

import math
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.batches import batch_dates
from fraudloom.storage.files import Location
from fraudloom.storage.scratch import new_scratch_path
from fraudloom.streaming.job import StreamJob


class ReplaySource:
    """A streaming file source in a scratch directory, populated from `rows` by `arrival` date."""

    def __init__(self, rows: DataFrame, arrival: str = "batch_date"):
        self.path = new_scratch_path(rows.sparkSession, "inbox")
        self._rows = rows
        self._day = F.to_date(arrival)
        Location(rows.sparkSession, self.path).create_folder()

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self.path
        )

    def days(self) -> list[date]:
        return batch_dates(self._rows.withColumn("batch_date", self._day))

    def deliver(self, start_date: date, end_date: date) -> None:
        self._rows.filter(self._day.between(start_date, end_date)).write.parquet(
            self.path, mode="append"
        )


def replay(
    job: StreamJob, *sources: ReplaySource, num_increments: int = 3
) -> DataFrame:
    """Replay all dates in up to `num_increments` increments and return the job's final result.

    The job stops after each increment and resumes from its checkpoint for the next.
    """
    dates = sorted({day for source in sources for day in source.days()})
    for increment in batched(dates, max(1, math.ceil(len(dates) / num_increments))):
        for source in sources:
            source.deliver(increment[0], increment[-1])
        job.catch_up()
    return job.result()
