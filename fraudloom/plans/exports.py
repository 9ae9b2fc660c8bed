"""Export enriched transactions and the report for downstream consumers."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.operators.sequences import balanced_block_id, nulls_last_sort_keys
from fraudloom.storage.scratch import materialize, scratch_scope
from fraudloom.storage.table import Table

JOURNAL_ORDER = ("trans_date", "trans_id", "card_num", "amt", "terminal")


def store_enriched(enriched: DataFrame, folder: str) -> Table:
    """Create or overwrite the denormalized table that the rules read."""
    table = Table(enriched.sparkSession, f"{folder}/enriched", enriched.schema)
    table.replace(enriched)
    return table


def export_journal(enriched: DataFrame, path: str) -> DataFrame:
    """Write all transactions, numbered in time order, to a new Parquet directory.

    Partition directory names are zero-padded, so reading files in path order yields `seq_no`
    order. Each block's starting offset is computed from the block sizes, so the rows are sorted
    and written only once.
    """
    spark = enriched.sparkSession
    columns = [*JOURNAL_ORDER, "passport_num", "terminal_city"]
    with scratch_scope(spark):
        rows = materialize(enriched.select(columns))
        # Break ties by scratch file position so large groups of identical rows can span blocks.
        rows = rows.withColumn(
            "place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        sort_keys = [*nulls_last_sort_keys(*JOURNAL_ORDER), "place"]
        rows = rows.withColumn("block", balanced_block_id(rows, sort_keys))
        block_sizes = dict(rows.groupBy("block").count().collect())
        offsets = accumulate(
            (block_sizes.get(i, 0) for i in range(max(block_sizes, default=0))),
            initial=0,
        )
        block_offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[block]"
        )
        seq_no = block_offset + F.row_number().over(
            Window.partitionBy("part").orderBy(*sort_keys)
        )
        rows = rows.withColumn("part", F.format_string("%08d", "block"))
        journal = rows.select(seq_no.alias("seq_no"), *columns, "part")
        journal.write.option("maxRecordsPerFile", 0).partitionBy("part").parquet(path)
    return spark.read.schema(journal.schema).parquet(path).drop("part")


def export_report(report: DataFrame, path: str) -> None:
    """Write a report in event time order to a new directory of semicolon-delimited CSV files."""
    report.orderBy(F.asc_nulls_last("event_dt")).write.csv(
        path,
        sep=";",
        header=True,
        timestampFormat="yyyy-MM-dd HH:mm:ss",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
