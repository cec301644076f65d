"""A small banking dataset of edge cases. All names, addresses and malformed strings are synthetic.

It covers nulls in non-key columns, orphaned foreign keys, boundary ids and amounts, tied timestamps and key skew:
one account, one customer and one transaction id each appear in about a third of their table's rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.helpers import at, money

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HOT_ACCOUNT_ID = 1

NAMES = (
    "Shelly Strauß",
    "shelly strauss",
    " Shelly  Straus",
    "Michelle Noël",
    "MICHELE NOEL",
    "Al",
    "A_l",
    "",
    " ",
)
TYPES = (
    "Deposit",
    "Deposit",
    "Withdrawal",
    "Withdrawal",
    "Transfer",
    "Payment",
    "deposit",
    "Deposit ",
    "nan",
    "",
)
STATUSES = (
    "active",
    "active",
    "active",
    "active",
    "Active",
    "active ",
    "terminated",
    "dormant",
)
AMOUNTS = ("0", "0.01", "-3.50", "10", "10", "10", "12.34", "25", "99.99", "5000")
LARGEST_AMOUNT = "9999999999999.99"
EDGE_CASE_FLOATS = (
    2.675,
    -2.665,
    0.005,
    1e13,
    9999999999999.996,
    9999999999999.99,
    float("nan"),
    float("inf"),
    1e300,
)
EDGE_CASE_TIMESTAMPS = (
    "1900-01-01",
    "2023-01-31 23:59:59.999999",
    "2023-03-12 02:30",
    "2024-01-22 23:59:59.999",
    "2024-02-01",
)
DATE_FORMATS = (
    "%d-%m-%Y %H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
    "%m-%d-%Y",
    " %d %b %Y ",
    "%Y%m%d",
)
MANUAL_DATE_FORMATS = (
    "%B %d, %Y %I:%M %p",
    "%a, %d %b %Y %H:%M:%S +0700",
    "%d.%m.%Y %H:%M",
    "%dth-%b-%Y",
    "%Y-%m-%d",
)
INVALID_DATES = (
    "",
    "today",
    "31-02-2024 10:00:00",
    "45308",
    "1724-03-01",
    "0000-01-01",
    "2024-01-01 24:00:00",
)
HEADERS = (
    "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id",
    '\ufeff"branch_id",amount,note,account_id,transaction_id,amount\r',
    'transaction_id,"account_id,transaction_date,amount,transaction_type,branch_id',
)
CSV_FIELDS = ("1", "+2", '"3"', "-4", "5", "6", "7", "8") * 4 + (
    "",
    "NA",
    '"a,""b"""',
    '"',
    " 1",
    "1.5",
    "9" * 19,
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def maybe_edge_case(default, *edge_cases):
        return pick(*edge_cases) if rng.random() < 0.12 else default

    def skewed_id(n_ids: int) -> int:
        return (
            HOT_ACCOUNT_ID
            if rng.random() < 1 / 3
            else maybe_edge_case(rng.randrange(n_ids), HIGHEST_ID, -5)
        )

    def random_timestamp(start: str, days: int) -> datetime:
        day_offset = pick(0, rng.randrange(days), rng.randrange(days), days - 12)
        return at(start) + timedelta(
            days=day_offset, hours=pick(2, 23), seconds=30 * rng.randrange(40)
        )

    def make_customer(customer_id: int) -> tuple:
        address = f"{rng.randrange(9)} Gießen  Road"
        email = f"{pick('p', 'P')}{rng.randrange(40)}@bank.example"
        values = (
            pick(*NAMES),
            address,
            rng.randrange(5),
            maybe_edge_case(30, -1, 24, 25, 120, 121),
            pick("f", "F ", "male"),
        )
        return customer_id, *map(
            maybe_null, (*values, pick(email, "none@bank.example"))
        )

    def make_account_values() -> tuple:
        balance = money(
            maybe_edge_case(pick("0", "-20", "100", "100", "7000.01"), LARGEST_AMOUNT)
        )
        opened = date(2022, 6, 1) + timedelta(days=rng.randrange(650))
        return tuple(
            map(
                maybe_null,
                (
                    skewed_id(66),
                    pick("saving", "saving", "checking"),
                    balance,
                    opened,
                    pick(*STATUSES),
                ),
            )
        )

    def make_change(change_id: int) -> tuple:
        changed_at = at("2024-02-01 02:00") + timedelta(days=rng.randrange(50))
        return (
            change_id,
            changed_at,
            pick("U", "U", "U", "I", "D", "d"),
            skewed_id(50),
            *make_account_values(),
        )

    def make_transaction(transaction_id: int) -> tuple:
        timestamp = maybe_edge_case(
            random_timestamp("2023-02-01", 365), *map(at, EDGE_CASE_TIMESTAMPS)
        )
        amount = money(maybe_edge_case(pick(*AMOUNTS), *AMOUNTS, LARGEST_AMOUNT))
        return (
            transaction_id,
            skewed_id(44),
            timestamp,
            maybe_null(amount),
            maybe_null(pick(*TYPES)),
            skewed_id(8),
        )

    def make_feed(
        n_rows: int, typed_dates: bool, date_formats=DATE_FORMATS
    ) -> list[tuple]:
        records = []
        for row_no in rng.sample(range(-50, 5000), n_rows):
            timestamp = random_timestamp("2024-01-20", 60)
            received_at = timestamp.replace(minute=0, second=0) + timedelta(
                hours=pick(-30, 1, 24, 24, 300)
            )
            date_text = maybe_edge_case(
                timestamp.strftime(pick(*date_formats)), *INVALID_DATES
            )
            values = (
                skewed_id(300),
                skewed_id(44),
                (
                    maybe_edge_case(timestamp, at("1752-12-31"), at("1753-01-01"))
                    if typed_dates
                    else date_text
                ),
                maybe_edge_case(float(pick(*AMOUNTS)), *EDGE_CASE_FLOATS),
                maybe_edge_case(pick(*TYPES), "NA", "é" * 50, "é" * 51),
                skewed_id(8),
            )
            records.append((row_no, received_at, *map(maybe_null, values)))
        return records

    def make_csv_lines(file_name: str, header: str | None, n_rows: int) -> list[tuple]:
        lines = (
            ",".join(pick(*CSV_FIELDS) for _ in range(maybe_edge_case(6, 0, 5, 7)))
            + pick("", "\r")
            for _ in range(n_rows)
        )
        numbered_lines = enumerate([header, *lines], start=1)
        return [
            (file_name, line_no, line)
            for line_no, line in numbered_lines
            if line is not None
        ]

    customers = [make_customer(n) for n in (*range(60), HIGHEST_ID)]
    changes = [make_change(n) for n in rng.sample(range(1000), 240)]
    posted_ids = (
        LOWEST_ID,
        HIGHEST_ID,
        *rng.sample([*range(-1400, 150), *range(10**12, 10**12 + 50)], 1500),
    )
    files = [
        *zip("abc", HEADERS, (120, 60, 5)),
        ("headless", None, 3),
        ("bare", HEADERS[0], 0),
    ]
    return {
        "src_state": [(1, "Großland"), (2, None)],
        "src_city": [(0, "Éden", 1), (1, "éden", 1), (2, None, 2), (3, " Nowhere", 9)],
        "src_branch": [
            (n, maybe_null(pick("North", "north ")), maybe_null("x" * 200))
            for n in (*range(7), HIGHEST_ID)
        ],
        "src_customer": customers,
        "src_customer_prior": [
            *(pick(row, row, make_customer(row[0])) for row in customers[5:]),
            make_customer(99),
        ],
        "src_account": [
            (HOT_ACCOUNT_ID, HOT_ACCOUNT_ID, "saving", money("15"), None, "active"),
            *(
                (n, *make_account_values())
                for n in (0, *range(2, 40), *range(100, 110), HIGHEST_ID)
            ),
        ],
        "account_change": changes + changes[:20],
        "posted_transaction": list(map(make_transaction, posted_ids)),
        "transaction_excel": make_feed(120, typed_dates=True),
        "transaction_csv": make_feed(240, typed_dates=False),
        "transaction_db": make_feed(300, typed_dates=False),
        "csv_landing": [line for file in files for line in make_csv_lines(*file)],
        "transaction_manual": make_feed(
            200, typed_dates=False, date_formats=MANUAL_DATE_FORMATS
        ),
    }
