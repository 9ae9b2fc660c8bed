"""Enrich transactions with the card, account, client and terminal dimensions.

Dimensions have one row per key, so enrichment preserves the row count. A null or unmatched join
key yields null dimension columns. `extra_keys` lists additional join keys: including `batch_date`
joins each batch to that day's dimension snapshot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import batch_timestamp
from fraudloom.functions.columns import full_name, passport_expiry
from fraudloom.operators.history import holds_at
from fraudloom.operators.joins import hint_hash_join, lookup
from fraudloom.operators.temporal import owner_periods
from fraudloom.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, VALIDITY, Dimension

PER_BATCH = ("batch_date",)


def build_client_profiles(
    clients: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select client attributes, deriving a full name and an expiry date for every passport."""
    return clients.select(
        *extra_cols,
        "client_id",
        full_name().alias("fio"),
        "date_of_birth",
        "passport_num",
        passport_expiry().alias("passport_valid_to"),
        "phone",
    )


def build_card_owners(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Denormalize cards, accounts and clients so that transactions need one join for all three."""
    profiles = build_client_profiles(clients).withColumnRenamed("client_id", "client")
    cards = cards.select(CARDS.columns)
    accounts = accounts.select(ACCOUNTS.columns)
    return lookup(lookup(cards, accounts, ["account"]), profiles, ["client"])


def with_owner(
    transactions: DataFrame, owners: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return lookup(transactions, owners, ["card_num", *extra_keys])


def with_terminal(
    transactions: DataFrame, terminals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    terminal_dim = terminals.select(*extra_keys, *TERMINALS.columns)
    terminal_dim = terminal_dim.withColumnRenamed("terminal_id", "terminal")
    return lookup(transactions, terminal_dim, ["terminal", *extra_keys])


def enrich(
    transactions: DataFrame,
    owners: DataFrame,
    terminals: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build the wide input for the rules. Join owners last to avoid shuffling their many columns."""
    return _move_terminal_columns_last(
        with_owner(
            with_terminal(transactions, terminals, extra_keys), owners, extra_keys
        )
    )


def enrich_by_batch(
    transactions: DataFrame, histories: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Enrich each batch with the dimension versions valid at its batch timestamp.

    The three owner histories are combined first, so a card is shuffled once per change rather than
    once per batch. The terminal history is joined directly, so a small stored table is broadcast
    and avoids a shuffle of the transactions. Validity intervals for a key must not overlap.
    """
    validity_cols = VALIDITY.names
    batch_ts = batch_timestamp()
    profiles = build_client_profiles(histories[CLIENTS], validity_cols)
    owners = owner_periods(histories[CARDS], histories[ACCOUNTS], profiles)
    terminal_dim = histories[TERMINALS].select(*validity_cols, *TERMINALS.columns)
    terminal_dim = terminal_dim.withColumnRenamed("terminal_id", "terminal")
    terminal_enriched = lookup(
        transactions, terminal_dim, ["terminal"], where=holds_at(batch_ts)
    ).drop(*validity_cols)
    in_owner_period = (batch_ts >= F.col("start")) & (batch_ts < F.col("stop"))
    enriched = lookup(
        terminal_enriched, hint_hash_join(owners), ["card_num"], where=in_owner_period
    )
    return _move_terminal_columns_last(enriched.drop("start", "stop"))


def _move_terminal_columns_last(joined: DataFrame) -> DataFrame:
    return joined.select(
        *joined.drop(*TERMINALS.attributes).columns, *TERMINALS.attributes
    )
