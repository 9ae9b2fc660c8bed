"""The fixed schemas and keys of the warehouse. Feed file columns map to them by position."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
AMOUNT = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by additional nullable columns."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def with_batch_date(base_schema: StructType) -> StructType:
    """Return the schema with a `batch_date` column appended."""
    return schema(base_schema, batch_date=DATE)


VALIDITY = schema(effective_from=TIME, effective_to=TIME, deleted_flg=INT)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A table loaded from full snapshots and stored as SCD Type 2 history."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def history_schema(self) -> StructType:
        return schema(VALIDITY, self.schema)


@dataclass(frozen=True, eq=False)
class Fact:
    """A table loaded in incremental batches, inserting only rows with new keys.

    `time` names the timestamp column in the key.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TERMINALS = Dimension(
    "terminals",
    schema(
        terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
    ),
)
CARDS = Dimension("cards", schema(card_num=TEXT, account=TEXT))
ACCOUNTS = Dimension("accounts", schema(account=TEXT, valid_to=TIME, client=TEXT))
CLIENTS = Dimension(
    "clients",
    schema(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=TIME,
        passport_num=TEXT,
        passport_valid_to=TIME,
        phone=TEXT,
    ),
)
# Terminals come as a file feed. The other dimensions are copied from the bank's source tables.
SOURCE_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (TERMINALS, *SOURCE_DIMENSIONS)

TRANSACTIONS = Fact(
    "transactions",
    schema(
        trans_id=TEXT,
        trans_date=TIME,
        amt=AMOUNT,
        card_num=TEXT,
        oper_type=TEXT,
        oper_result=TEXT,
        terminal=TEXT,
    ),
    key=("trans_id", "trans_date"),
    time="trans_date",
)
BLACKLIST = Fact(
    "passport_blacklist",
    schema(entry_dt=TIME, passport_num=TEXT),
    key=("entry_dt", "passport_num"),
    time="entry_dt",
)
FACTS = (TRANSACTIONS, BLACKLIST)

ALERT = schema(event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT)
REPORT = schema(ALERT, report_dt=TIME)
REVIEW = schema(
    review_id=LONG, trans_id=TEXT, trans_date=TIME, reviewed_at=TIME, is_fraud=INT
)
OFFICE_RECORD = schema(schema(record_id=LONG), CLIENTS.schema)
PACKED_FILE = schema(path=TEXT, modified_at=TIME, content=BinaryType())

# Columns that the sources pad with spaces to a fixed width.
PADDED_COLUMNS = ("card_num", "account")

# Maximum length, in characters, of each text column in a file feed.
MAX_LENGTHS = {
    "trans_id": 11,
    "card_num": 20,
    "oper_type": 8,
    "oper_result": 7,
    "terminal": 5,
    "terminal_id": 5,
    "terminal_type": 3,
    "terminal_city": 70,
    "terminal_address": 255,
    "passport_num": 11,
}
