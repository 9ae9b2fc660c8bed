"""A small synthetic bank dataset designed to trigger edge cases.

Low-cardinality keys and amounts and coarse timestamps make ties, boundary values, duplicate ids,
conflicts and changes to and from null far more common than in a realistically sized sample.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from tests.support.files import make_transaction_file, transaction_line, make_workbook
from tests.support.rows import OPEN_END, at, day, write_bank

# With this seed every query returns a non-empty result.
SEED = 12
DAYS = 6
PASSPORTS = [f"0000 00000{n}" for n in range(9)]
PHONES = [*[f"+0 000 111-00-{n:02d}" for n in range(40)], *["+0 000 000-00-00"] * 10]
CITIES = [
    "Аск",
    "Аск",
    "Аск",
    "Аск ",
    "Бор",
    "Évry",
    "\N{MATHEMATICAL BOLD CAPITAL A}",
    "ｚ",
]
TERMINALS = [f"T{n}" for n in range(8)]
CARDS = [f"{n:04d}" for n in range(14)]
ACCOUNTS = [f"a{n}" for n in range(12)]
CLIENTS = [f"c{n:02d}" for n in range(10)]
OFFICES = ["north", "south east/№ 1+2%"]
MALFORMED_LINES = ["", " ", "1;2", "1;2024-02-30;1;;;;", "1;;1e3;;;;", "1;;;;;;TOOLONG"]
# Sampling weights for the ways a key can appear in a snapshot.
SNAPSHOT_CASE_WEIGHTS = {"once": 30, "absent": 2, "twice": 3, "conflict": 1}
AMOUNTS = [
    Decimal(text) for text in "-5 0 10 11 12 13 14.50 15 16 900 10000 25000".split()
]


class EdgeCaseBank:
    def __init__(self, seed: int = SEED):
        self.random = Random(seed)
        expiries = [
            at(days=2),
            at(300, days=4),
            at(days=DAYS),
            at(days=DAYS + 30),
            at(days=900),
        ]
        names = ["Ая", "Бо", "Бо ", ""]
        self.person = [
            names,
            names,
            names,
            [datetime(1899, 1, 1), at(days=-9000)],
            PASSPORTS,
            expiries,
            PHONES,
        ]
        self.terminals = self.snapshots(
            TERMINALS, [["ATM", "POS"], CITIES, ["a", "b"]], skipped=2
        )
        self.cards = self.snapshots(
            CARDS, [[*ACCOUNTS, "a0  ", "none"]], skipped=None, padded=True
        )
        self.accounts = self.snapshots(
            ACCOUNTS, [expiries, [*CLIENTS, "none"]], skipped=3, padded=True
        )
        self.clients = (
            self.snapshots(CLIENTS, self.person, skipped=None) + self.chain_of_clients()
        )
        self.transactions = [
            row for day_index in range(DAYS) for row in self.delivery(day_index)
        ]
        self.transactions += self.resends()
        midnights = [at(days=day_index) for day_index in range(DAYS)]
        entries = [(self.pick(midnights), self.pick(PASSPORTS[:5])) for _ in range(9)]
        self.blacklist = [
            (*entry, day(day_index))
            for day_index in range(DAYS)
            if day_index != 4
            for entry in self.random.choices(entries[: 3 + day_index], k=4)
        ]

    def pick(self, values: list, nulls: float = 0.06):
        return None if self.random.random() < nulls else self.random.choice(values)

    def snapshots(
        self, keys: list, domains: list, skipped: int | None, padded: bool = False
    ) -> list:
        rows = []
        for key in [*keys, None]:
            values = [self.pick(domain) for domain in domains]
            for day_index in range(DAYS):
                if self.random.random() < 0.4:
                    column = self.random.randrange(len(domains))
                    values[column] = self.pick(domains[column], nulls=0.3)
                (scenario,) = self.random.choices(
                    list(SNAPSHOT_CASE_WEIGHTS), SNAPSHOT_CASE_WEIGHTS.values()
                )
                conflicting_values = [self.pick(domain) for domain in domains]
                records_by_scenario = {
                    "once": [values],
                    "absent": [],
                    "twice": [values] * 2,
                    "conflict": [values, conflicting_values],
                }
                for record in (
                    records_by_scenario[scenario] if day_index != skipped else []
                ):
                    padding = " " * self.random.randrange(3) if padded else ""
                    rows.append((key and key + padding, *record, day(day_index)))
        return rows

    def chain_of_clients(self) -> list:
        """Generate a chain of clients with shuffled ids, each linked to the next by one attribute."""
        ids = self.random.sample(range(100, 200), 9)
        passports = [
            PASSPORTS[0],
            *[f"link {(n + 1) // 2}" for n in range(1, len(ids))],
        ]
        return [
            (
                f"c{client_id}",
                "Цеп",
                None,
                None,
                None,
                passports[n],
                None,
                f"link {n // 2}",
                day(n % DAYS),
            )
            for n, client_id in enumerate(ids)
        ]

    def delivery(self, day_index: int) -> list:
        rows = []
        for _ in range(60):
            # Bursts cluster around 00:00, 06:00 and 12:00; some are offset from the batch date.
            hour = self.random.choice([0, 5.5, 12, 23.5])
            day_offset = self.random.choice([0] * 9 + [-3, -1, 1])
            seconds = 3600 * hour + 300 * self.random.randrange(13)
            card = self.pick([*CARDS, *["0000 "] * 4, "none"])
            amounts = sorted(
                self.random.choices(AMOUNTS, k=self.random.randint(1, 5)), reverse=True
            )
            for attempt, amount in enumerate(amounts, 1):
                seconds += self.random.choice([0, 0, 0.5, 1, 7, 7, 600, 600, 1200])
                likely_result = "SUCCESS" if attempt == len(amounts) else "REJECT"
                rows.append(
                    (
                        self.pick([f"{self.random.randrange(2500):011d}"], 0.03),
                        self.pick([at(seconds, day_index + day_offset)], 0.03),
                        self.pick([amount], 0.03),
                        card,
                        self.pick(["PAYMENT", "PAYMENT", "WITHDRAW", "DEPOSIT"]),
                        self.pick(
                            [*[likely_result] * 9, "SUCCESS", "SUCCESS", "success"],
                            0.03,
                        ),
                        self.pick([*TERMINALS, "T0", "T0", "T0 "]),
                        day(day_index),
                    )
                )
        return rows

    def resends(self) -> list:
        """Generate resent transactions, either unchanged or with a different amount or card."""
        rows = []
        for trans_id, time, amount, card, *rest, batch_date in self.random.sample(
            self.transactions, 90
        ):
            amount = self.random.choice([amount, amount, self.pick(AMOUNTS)])
            card = self.random.choice([card, card, self.pick(CARDS)])
            resend_date = min(
                batch_date + timedelta(days=self.random.randrange(3)), day(DAYS - 1)
            )
            num_copies = self.random.choice([1, 1, 1, 4])
            rows += [(trans_id, time, amount, card, *rest, resend_date)] * num_copies
        return rows

    def client_history(self) -> list:
        rows = []
        first_snapshot = [row for row in self.clients if row[-1] == day(0)]
        for client_id, *values, _ in [*first_snapshot[2:], self.clients[-1]]:
            for _ in range(self.random.randint(1, 7)):
                start = datetime(2023, self.random.choice([1, 4, 7, 10]), 1)
                end_times = [
                    datetime(2023, month, 1) - timedelta(seconds=n)
                    for month in (4, 7, 10)
                    for n in range(3)
                ]
                end = self.random.choice([*end_times, *[OPEN_END] * 3])
                flag = int((end != OPEN_END) != (self.random.random() < 0.15))
                if self.random.random() < 0.3:
                    column = self.random.randrange(len(values))
                    values[column] = self.pick(self.person[column], nulls=0.4)
                rows += [(start, end, flag, client_id, *values)] * self.random.choice(
                    [1, 1, 1, 2]
                )
        return rows

    def reviews(self) -> list:
        return [
            (
                review_id,
                *row[:2],
                at(days=9 + self.random.randrange(2)),
                self.pick([0, 0, 1], 0.1),
            )
            for review_id, row in enumerate(
                self.random.choices(self.transactions[300:], k=400)
            )
        ]

    def feed_rows(self) -> dict[str, list]:
        """Return the staging table rows that can be represented in feed files."""
        whole_second_rows = [
            r for r in self.transactions if r[1] is None or not r[1].microsecond
        ]
        return {
            "card_transactions": whole_second_rows,
            "terminal_snapshots": [row for row in self.terminals if any(row[:-1])],
            "passport_blacklist": [row for row in self.blacklist if any(row[:-1])],
        }

    def feed_files(self) -> dict[str, bytes]:
        """Serialize `feed_rows` as files from two offices, adding malformed lines and files."""
        feeds, files = self.feed_rows(), {}
        for date, (office_index, office) in product(
            map(day, range(DAYS)), enumerate(OFFICES)
        ):
            transactions, terminals, entries = (
                [row[:-1] for row in rows if row[-1] == date][office_index::2]
                for rows in feeds.values()
            )
            lines = [*map(transaction_line, transactions), *MALFORMED_LINES]
            content = make_transaction_file(
                *lines, ending="\r\n" if office_index else "\n"
            )
            files[f"{office}/transactions_{date:%d%m%Y}.txt"] = content
            if terminals:
                workbook = make_workbook(
                    *terminals, ("T9", "KIOSK"), shared=bool(office_index)
                )
                files[f"{office}/terminals_{date:%d%m%Y}.xlsx"] = workbook
            if entries:
                cells = [(time and str(time), passport) for time, passport in entries]
                workbook = make_workbook(*cells, ("soon", "1"))
                files[f"{office}/passport_blacklist_{date:%d%m%Y}.xlsx"] = workbook
        return files | {
            f"north/terminals_{day(2):%d%m%Y}.xlsx": make_workbook(("T1", "ATM"))[:200],
            f"north/passport_blacklist_{day(4):%d%m%Y}.xlsx": b"",
            f"west/transactions_{day(1):%d%m%Y}.txt": make_transaction_file(),
            "north/transactions_31022024.txt": make_transaction_file("1;;;;;;"),
            "north/archive/transactions_01012024.txt.backup": make_transaction_file(
                "1;;;;;;"
            ),
        }

    def tables(self) -> dict[str, list]:
        return {
            "card_transactions": self.transactions,
            "passport_blacklist": self.blacklist,
            "terminal_snapshots": self.terminals,
            "card_snapshots": self.cards,
            "account_snapshots": self.accounts,
            "client_snapshots": self.clients,
            "prior_client_history": self.client_history(),
            "fraud_reviews": self.reviews(),
            "landing_files": [
                (path, at(days=self.random.randrange(9)), content)
                for path, content in self.feed_files().items()
            ],
        }


def write_edge_case_bank(folder: Path, seed: int = SEED) -> str:
    return write_bank(folder, **EdgeCaseBank(seed).tables())
