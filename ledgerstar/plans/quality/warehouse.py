"""Star schema data quality checks: row counts, nulls, keys, letter case, spelling variants and length limits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)

from ledgerstar.functions.money import zero_if_null
from ledgerstar.functions.text import longer_than
from ledgerstar.model import (
    DIM_ACCOUNT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    FACT,
    STAR_TABLES,
    Table,
)
from ledgerstar.operators.joins import flag_missing_keys
from ledgerstar.plans.loads.fact import select_valid_rows
from ledgerstar.plans.loads.feeds import read_validated_transactions
from ledgerstar.plans.star import (
    SOURCE_COLUMNS,
    UPPER_CASED,
    Star,
    StarLocation,
    to_warehouse_columns,
    with_city_and_state,
)
from ledgerstar.scratch import materialize
from ledgerstar.sources.catalog import Sources

# Expected letter case of the customer dimension's string columns.
EXPECTED_CASE = {**dict.fromkeys(UPPER_CASED, "upper"), "Email": "lower"}

# Categorical columns that the reports compare or group by.
CODE_COLUMNS = {
    DIM_ACCOUNT: ["AccountType", "Status"],
    DIM_CUSTOMER: ["Gender"],
    FACT: ["TransactionType"],
}


def warehouse_table_counts(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return the row count of each star schema table."""
    return warehouse_null_check(spark, source).drop("NullNames")


def warehouse_null_check(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count each table's total rows and rows with a null required column. Empty strings don't count as null."""
    star = Star.open(spark, source)
    return _union_all(
        star.read(table, *table.required).agg(
            lit(table.name).alias("TableName"),
            count("*").alias("RecordCount"),
            count_if(table.lacks_required()).alias("NullNames"),
        )
        for table in STAR_TABLES
    )


def orphan_keys(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return one row per foreign key with no matching dimension row, including accounts with no customer."""
    star = Star.open(spark, source)
    transactions = star.transactions("TransactionID", "AccountID", "BranchID")
    flagged_transactions = _flag_missing_key(
        _flag_missing_key(transactions, star, DIM_ACCOUNT),
        star,
        DIM_BRANCH,
        transactions,
    )
    flagged_accounts = _flag_missing_key(
        star.accounts("AccountID", "CustomerID"), star, DIM_CUSTOMER
    )

    def extract_issues(df: DataFrame, id_column: str, *keys: str) -> DataFrame:
        issue_structs = (
            struct(
                col(f"missing_{key}").alias("missing"),
                lit(f"Missing {key}").alias("Issue"),
                col(id_column).alias("RowID"),
                col(key).alias("MissingID"),
            )
            for key in keys
        )
        orphans = df.filter(reduce(or_, (col(f"missing_{key}") for key in keys)))
        return (
            orphans.select(inline(array(*issue_structs)))
            .filter("missing")
            .drop("missing")
        )

    return extract_issues(
        flagged_transactions, "TransactionID", "AccountID", "BranchID"
    ).union(extract_issues(flagged_accounts, "AccountID", "CustomerID"))


def case_rule_check(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Count case rule violations per customer string column, both in the source and after the load."""
    sources = Sources.open(spark, source)
    source_columns = [SOURCE_COLUMNS[name] for name in EXPECTED_CASE]
    customers = with_city_and_state(sources.read("src_customer"), sources)
    # Nest the source columns in a struct: some differ from the warehouse names only in case, which is ambiguous to Spark.
    source_and_loaded = to_warehouse_columns(
        customers.withColumn("Source", struct(*source_columns)),
        list(EXPECTED_CASE),
        "Source",
    )
    return _aggregate_as_rows(
        source_and_loaded,
        (
            {
                "ColumnName": lit(name),
                "ExpectedCase": lit(case),
                "CheckedRows": count(name),
                "SourceViolations": count_if(
                    _violates_case(col("Source")[SOURCE_COLUMNS[name]], case)
                ),
                "LoadedViolations": count_if(_violates_case(col(name), case)),
            }
            for name, case in EXPECTED_CASE.items()
        ),
    )


def code_spelling_check(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Find types, statuses and genders that differ from the most common spelling only in case or surrounding spaces.

    Reports compare strings exactly, so they treat 'deposit' as an outflow and exclude an 'Active' account.
    This check shows how many rows are affected.
    """
    star = Star.open(spark, source)
    spellings = _union_all(
        star.read(table, *columns)
        .unpivot(lit(table.name).alias("TableName"), columns, "ColumnName", "Spelling")
        .filter(isnotnull("Spelling"))
        for table, columns in CODE_COLUMNS.items()
    )
    counts = spellings.groupBy("TableName", "ColumnName", "Spelling").agg(
        count("*").alias("RowCount")
    )
    variant_window = Window.partitionBy("ColumnName", lower(trim("Spelling"))).orderBy(
        desc("RowCount"), "Spelling"
    )
    return counts.withColumn(
        "UsualSpelling", first("Spelling").over(variant_window)
    ).filter("Spelling != UsualSpelling")


def column_contract_profile(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Return each column's declared position and constraints with its null and length metrics. One pass per table."""
    star = Star.open(spark, source)

    def profile_column(table: Table, position: int, name: str) -> dict[str, Column]:
        max_length = table.limits.get(name)
        return {
            "TableName": lit(table.name),
            "ColumnName": lit(name),
            "Position": lit(position),
            "Nullable": lit(name not in table.key),
            "MaxLength": lit(max_length).cast("int"),
            "NullRows": count_if(isnull(name)),
            "LongestValue": (
                F.max(length(name)) if max_length else lit(None).cast("int")
            ),
            "OverLimitRows": (
                count_if(longer_than(name, max_length))
                if max_length
                else lit(None).cast("bigint")
            ),
        }

    return _union_all(
        _aggregate_as_rows(
            star.read(table),
            (
                profile_column(table, *column)
                for column in enumerate(table.columns, start=1)
            ),
        )
        for table in STAR_TABLES
    )


def warehouse_validation_suite(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Run the acceptance checks and return each one's checked and failing row counts and pass/fail result.

    ``source`` is either a loaded warehouse or raw sources. For sources, the checks run on the tables a load would build.
    Failing rows are only counted, so a failed check doesn't stop the others.
    """
    star = Star.open(spark, source)
    if star.sources:
        star = star.having(
            FACT,
            materialize(
                select_valid_rows(read_validated_transactions(star.sources, star)),
                "fact",
            ),
        )

    def build_check_result(
        name: str, failing_count: Column, checked_count: Column
    ) -> dict[str, Column]:
        return {
            "check_name": lit(name),
            "checked_rows": checked_count,
            "failing_rows": failing_count,
            "passed": failing_count == 0,
        }

    def run_row_checks(df: DataFrame, **failure_conditions: Column) -> DataFrame:
        return _aggregate_as_rows(
            df,
            (
                build_check_result(name, count_if(condition), count("*"))
                for name, condition in failure_conditions.items()
            ),
        )

    counts_by_id = star.transactions().groupBy("TransactionID").count()
    row_count = col("count")
    duplicate_count = zero_if_null(F.sum(when(row_count > 1, row_count)))
    return _union_all(
        [
            run_row_checks(star.branches(), branch_nulls=DIM_BRANCH.lacks_required()),
            run_row_checks(
                _flag_missing_key(star.accounts(), star, DIM_CUSTOMER),
                account_nulls=DIM_ACCOUNT.lacks_required(),
                missing_customer=col("missing_CustomerID"),
            ),
            run_row_checks(
                star.customers(),
                customer_nulls=DIM_CUSTOMER.lacks_required(),
                customer_case=reduce(
                    or_,
                    (
                        _violates_case(col(name), case)
                        for name, case in EXPECTED_CASE.items()
                    ),
                ),
            ),
            run_row_checks(
                _flag_missing_key(
                    star.transactions("AccountID", *FACT.required), star, DIM_ACCOUNT
                ),
                fact_nulls=FACT.lacks_required(),
                missing_account=col("missing_AccountID"),
            ),
            _aggregate_as_rows(
                counts_by_id,
                [
                    build_check_result(
                        "duplicate_transaction",
                        duplicate_count,
                        zero_if_null(F.sum(row_count)),
                    )
                ],
            ),
        ]
    )


def _violates_case(text: Column, case: str) -> Column:
    return text != (upper(text) if case == "upper" else lower(text))


def _flag_missing_key(
    df: DataFrame, star: Star, dimension: Table, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add a ``missing_<key>`` flag that is true when the foreign key to ``dimension`` is null or unmatched."""
    (key,) = dimension.key
    return flag_missing_keys(df, star.read(dimension, key), key, keys_from)


def _aggregate_as_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of aggregates in one pass."""
    structs = (
        struct(*(value.alias(name) for name, value in row_spec.items()))
        for row_spec in row_specs
    )
    return df.agg(array(*structs).alias("results")).select(inline("results"))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
