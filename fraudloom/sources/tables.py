"""A folder of the bank's staged tables, each a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom import schemas
from fraudloom.schemas import Dimension, Fact
from fraudloom.session import configure, tune_partition_sizes
from fraudloom.storage.files import Location

_TABLE_NAMES = {
    schemas.TRANSACTIONS: "card_transactions",
    schemas.BLACKLIST: "passport_blacklist",
    schemas.TERMINALS: "terminal_snapshots",
    schemas.CARDS: "card_snapshots",
    schemas.ACCOUNTS: "account_snapshots",
    schemas.CLIENTS: "client_snapshots",
}


def trim_trailing_spaces(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from fixed-width columns, where they are only padding."""
    padded_cols = [name for name in schemas.PADDED_COLUMNS if name in df.columns]
    return df.withColumns({name: F.rtrim(name) for name in padded_cols})


class BankTables:
    """Reads the tables with their fixed schemas. Timestamps without a time zone are read as UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def path(self, table: Dimension | Fact | str) -> str:
        return f"{self.folder}/{_TABLE_NAMES.get(table, table)}.parquet"

    def require(self, tables: Iterable[Dimension | Fact]) -> None:
        """Fail fast if any tables are missing, listing all of them in the error."""
        paths = [self.path(table) for table in tables]
        if missing := [
            path for path in paths if not Location(self.spark, path).exists()
        ]:
            raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")

    def deliveries(self, table: Dimension | Fact) -> DataFrame:
        """Read all snapshots of a dimension, or all batches of a fact, with their batch dates."""
        return trim_trailing_spaces(
            self._read(table, schemas.with_batch_date(table.schema))
        )

    def transactions(self) -> DataFrame:
        return self.deliveries(schemas.TRANSACTIONS)

    def blacklist(self) -> DataFrame:
        return self.deliveries(schemas.BLACKLIST)

    def client_history(self) -> DataFrame:
        """Read the client history written by previous runs."""
        return self._read("prior_client_history", schemas.CLIENTS.history_schema)

    def office_clients(self) -> DataFrame:
        """Read the client records entered manually at offices without a duplicate check."""
        return self._read("office_clients", schemas.OFFICE_RECORD)

    def reviews(self) -> DataFrame:
        """Read the outcomes of analysts' transaction fraud reviews."""
        return self._read("fraud_reviews", schemas.REVIEW)

    def _read(self, table: Dimension | Fact | str, schema: StructType) -> DataFrame:
        tune_partition_sizes(
            self.spark, Location(self.spark, self.path(table)).count_bytes()
        )
        return self.spark.read.schema(schema).parquet(self.path(table))
