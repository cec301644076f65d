"""Explicit schemas for all inputs. Schema inference is never used."""

CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_name string, address string, city_id bigint, "
    "age int, gender string, email string"
)
ACCOUNT_SCHEMA = (
    "account_id bigint, customer_id bigint, account_type string, balance decimal(15,2), "
    "date_opened date, status string"
)

# Transaction columns common to all feeds.
FEED_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "branch_id",
)


def _feed_schema(date_type: str) -> str:
    return (
        "row_no bigint, received_at timestamp_ntz, transaction_id bigint, account_id bigint, "
        f"transaction_date {date_type}, amount double, transaction_type string, branch_id bigint"
    )


SCHEMAS = {
    "src_state": "state_id bigint, state_name string",
    "src_city": "city_id bigint, city_name string, state_id bigint",
    "src_branch": "branch_id bigint, branch_name string, branch_location string",
    "src_customer": CUSTOMER_SCHEMA,
    "src_customer_prior": CUSTOMER_SCHEMA,
    "src_account": ACCOUNT_SCHEMA,
    "account_change": f"change_id bigint, changed_at timestamp_ntz, op string, {ACCOUNT_SCHEMA}",
    "posted_transaction": (
        "transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount decimal(15,2), "
        "transaction_type string, branch_id bigint"
    ),
    "transaction_excel": _feed_schema("timestamp_ntz"),
    "transaction_csv": _feed_schema("string"),
    "transaction_db": _feed_schema("string"),
    "transaction_manual": _feed_schema("string"),
    "csv_landing": "file_name string, line_no bigint, line_text string",
}
