"""Tests that every job with a SQL equivalent matches its reference query in DuckDB."""

import pytest

from ledgerstar.crosschecks import load_sql_statements
from ledgerstar.jobs import JOBS
from ledgerstar.sources.schemas import SCHEMAS
from tests.helpers import assert_matches_sql, plan_of

STATEMENTS = load_sql_statements()

# Jobs that salt keys, split their input or materialize a step when their tables are too large to broadcast.
SIZE_AWARE = (
    "account_running_balance",
    "amount_outliers",
    "balance_per_account",
    "balance_per_customer",
    "balance_per_customer_all",
    "csv_feed_ingest",
    "customer_activity_summary",
    "customer_identity_clusters",
    "customer_transaction_detail",
    "demographic_cube",
    "dim_account_history",
    "dim_customer_snapshot_merge",
    "double_postings",
    "fact_incremental_merge",
    "fact_load_summary",
    "feed_conflicts",
    "geography_rollup",
    "hidden_valid_copies",
    "monetary_unit_sample",
    "orphan_keys",
    "overdraft_episodes",
    "reject_replay",
    "report_procedure_calls",
    "star_export",
    "stream_csv_ingest",
    "stream_fact_load",
    "stream_feed_match",
    "stream_feed_quality",
    "top_customers_per_branch",
    "transaction_id_gaps",
    "transaction_status_as_of",
    "warehouse_database_publish",
    "warehouse_full_load",
    "warehouse_incremental_load",
    "warehouse_validation_suite",
)


def assert_query_matches_sql(spark, name, folder):
    result = JOBS[name](spark, str(folder))
    plan = plan_of(result)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert_matches_sql(result, folder, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_data(spark, sample_data, name):
    assert_query_matches_sql(spark, name, sample_data / "sf0.001")


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_case_data(spark, odd_bank, name):
    assert_query_matches_sql(spark, name, odd_bank)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_bank, name):
    if name in STATEMENTS:
        assert_query_matches_sql(spark, name, empty_bank)
    else:
        assert len(JOBS[name](spark, empty_bank).collect()) == (
            len(SCHEMAS) if name == "source_health_check" else 0
        )
