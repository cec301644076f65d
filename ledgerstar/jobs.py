"""Every job that can be run by name. Each takes a session and a source, and returns a DataFrame."""

from ledgerstar.plans.loads import (
    accounts,
    customers,
    dimensions,
    export,
    fact,
    feeds,
    full,
    ingest,
    merge,
    nightly,
    publish,
)
from ledgerstar.plans.models import (
    anomalies,
    closure,
    estimates,
    forecast,
    imputation,
    matching,
    segments,
)
from ledgerstar.plans.quality import audit, inputs, previews
from ledgerstar.plans.quality import dates as date_checks
from ledgerstar.plans.quality import feeds as feed_checks
from ledgerstar.plans.quality import warehouse as warehouse_checks
from ledgerstar.plans.reports import (
    activity,
    balances,
    daily,
    deploy,
    ledger,
    procedures,
    rollups,
    statements,
)
from ledgerstar.streaming import feeds as live_feeds
from ledgerstar.streaming import loads as live_loads
from ledgerstar.streaming import reports as live_reports

LOADS = (
    full.warehouse_full_load,
    nightly.warehouse_incremental_load,
    dimensions.dimensions_load,
    dimensions.dim_branch_load,
    dimensions.dim_account_load,
    dimensions.dim_customer_load,
    fact.fact_transaction_load,
    fact.fact_load_with_guessed_dates,
    fact.fact_rejects,
    fact.fact_load_summary,
    ingest.csv_feed_ingest,
    ingest.excel_feed_ingest,
    feeds.combine_feeds,
    feeds.dedup_keep_first,
    merge.fact_incremental_merge,
    merge.daily_totals_restatement,
    merge.reject_replay,
    accounts.dim_account_upsert,
    accounts.dim_account_history,
    accounts.transaction_status_as_of,
    customers.dim_customer_snapshot_merge,
    export.star_export,
    publish.warehouse_database_publish,
)

REPORTS = (
    daily.daily_transaction,
    daily.daily_transaction_trend,
    daily.branch_daily_cash_flow,
    balances.balance_per_customer,
    balances.balance_per_customer_all,
    balances.balance_per_customer_ignoring_case,
    balances.customer_transaction_detail,
    balances.balance_per_account,
    procedures.report_procedure_calls,
    deploy.warehouse_sql_deploy,
    ledger.account_running_balance,
    ledger.overdraft_episodes,
    statements.account_monthly_statement,
    statements.average_daily_balance,
    statements.savings_interest_accrual,
    rollups.geography_rollup,
    rollups.demographic_cube,
    activity.dormant_accounts,
    activity.top_customers_per_branch,
    activity.customer_activity_summary,
    activity.opening_cohort_activity,
)

CHECKS = (
    inputs.source_health_check,
    previews.source_preview,
    previews.warehouse_preview,
    feed_checks.feed_preview,
    feed_checks.duplicate_transaction_ids,
    feed_checks.feed_overlap_summary,
    feed_checks.feed_conflicts,
    feed_checks.hidden_valid_copies,
    feed_checks.feed_lateness_profile,
    date_checks.normalize_transaction_dates,
    date_checks.feed_date_profile,
    date_checks.swapped_date_suspects,
    date_checks.free_form_date_guess,
    warehouse_checks.warehouse_validation_suite,
    warehouse_checks.warehouse_table_counts,
    warehouse_checks.warehouse_null_check,
    warehouse_checks.orphan_keys,
    warehouse_checks.case_rule_check,
    warehouse_checks.code_spelling_check,
    warehouse_checks.column_contract_profile,
    audit.double_postings,
    audit.transaction_id_gaps,
    audit.amount_outliers,
    audit.monetary_unit_sample,
)

STREAMS = (
    live_loads.stream_fact_load,
    live_loads.stream_dim_account_upsert,
    live_loads.stream_csv_ingest,
    live_feeds.stream_feed_quality,
    live_feeds.stream_feed_match,
    live_reports.stream_daily_transaction,
    live_reports.stream_account_balance,
    live_reports.stream_velocity_alerts,
)

MODELS = (
    estimates.approx_active_accounts,
    estimates.approx_amount_quantiles,
    estimates.approx_heavy_accounts,
    matching.similar_customer_names,
    matching.customer_identity_clusters,
    segments.customer_segments,
    segments.branch_communities,
    imputation.transaction_type_imputation,
    closure.account_closure_risk,
    forecast.branch_volume_forecast,
    anomalies.transaction_anomaly_scores,
)

JOBS = {job.__name__: job for job in (*LOADS, *REPORTS, *CHECKS, *STREAMS, *MODELS)}

# The result rows that make a run count as failed, so that a scheduler can hold back what depends on it.
FAILURE_CONDITIONS = {
    full.warehouse_full_load: "Status = 'refused'",
    dimensions.dimensions_load: "Status = 'refused'",
    dimensions.dim_branch_load: "NOT Fits",
    dimensions.dim_account_load: "NOT Fits",
    dimensions.dim_customer_load: "NOT Fits",
    publish.warehouse_database_publish: "Outcome = 'REFUSED'",
    inputs.source_health_check: "problem IS NOT NULL",
    warehouse_checks.warehouse_validation_suite: "NOT passed",
}
