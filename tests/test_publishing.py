"""Tests that commits are atomic and rewrite only the affected month partitions or key buckets."""

import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from ledgerstar.model import Monthly, Table
from ledgerstar.plans import upkeep
from ledgerstar.plans.loads.upserts import delete_by_key, upsert
from ledgerstar.session import create_local_df
from ledgerstar.sources.table_files import KEY_BUCKETS
from ledgerstar.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.helpers import plan_of, rows, setting

PLAIN = Table("Plain", key=("id",))
MONTHLY = Table("Monthly", key=("id",), monthly=Monthly("month", "day"))
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_df(
        spark, records, "id bigint, day date"
    ).coalesce(1)


def test_failed_write_keeps_previous_version_of_every_table(warehouse, frame, spark):
    warehouse.replace(PLAIN, frame((1, JANUARY)))
    with pytest.raises(PySparkException), warehouse.change() as change:
        change.replace(PLAIN, frame((2, JANUARY)))
        change.replace(
            MONTHLY,
            spark.range(3).withColumn("day", raise_error("disk full").cast("date")),
        )
    reopened = Warehouse(spark, warehouse.folder.uri)
    assert rows(reopened.read(PLAIN)) == [(1, JANUARY)]
    with pytest.raises(LookupError):
        reopened.read(MONTHLY)


def test_reads_use_snapshot_isolation(warehouse, frame, spark):
    warehouse.replace(PLAIN, frame((1, JANUARY)))
    snapshot_df, (old_folder,) = warehouse.read(PLAIN), warehouse.folders(PLAIN)
    warehouse.replace(PLAIN, frame((2, JANUARY)))
    assert (rows(snapshot_df, "id"), rows(warehouse.read(PLAIN), "id")) == (
        [(1,)],
        [(2,)],
    )
    assert rows(upkeep.unused_folders(spark, warehouse)) == [
        (old_folder.rpartition("/")[0],)
    ]


def test_concurrent_writes_conflict_only_on_same_table(warehouse, frame):
    first_change = warehouse.begin()
    conflicting_change = warehouse.begin()
    unrelated_change = warehouse.begin()
    first_change.replace(PLAIN, frame((1, JANUARY)))
    conflicting_change.replace(PLAIN, frame((2, JANUARY)))
    unrelated_change.replace(MONTHLY, frame((3, JANUARY)))
    first_change.commit()
    unrelated_change.commit()
    with pytest.raises(ConcurrentWriteError):
        conflicting_change.commit()
    assert (rows(warehouse.read(PLAIN), "id"), rows(warehouse.read(MONTHLY), "id")) == (
        [(1,)],
        [(3,)],
    )


def test_partition_overwrite_preserves_files_in_other_partitions(warehouse, frame):
    warehouse.replace(MONTHLY, frame((1, JANUARY), (2, FEBRUARY), (3, MARCH)))
    january_folder = warehouse.folders(MONTHLY)[0]
    with warehouse.change() as change:
        change.replace_parts(MONTHLY, frame((4, FEBRUARY)), {str(FEBRUARY), str(MARCH)})
    assert rows(warehouse.read(MONTHLY), "id") == [(1,), (4,)]
    assert warehouse.folders(MONTHLY)[0] == january_folder
    assert "PartitionFilters" in plan_of(
        warehouse.read(MONTHLY).filter(col("month") == JANUARY)
    )


@pytest.mark.parametrize("good_ids", [[], [1], [1, 2]])
def test_write_split_routes_rows_to_two_tables(warehouse, frame, good_ids):
    valid, rejected = warehouse.files.write_split(
        frame((1, JANUARY), (2, MARCH)),
        col("id").isin(good_ids),
        (MONTHLY, ["id", "day"]),
        (PLAIN, ["id"]),
    )
    assert (valid.rows.columns, rejected.rows.columns) == (
        ["id", "day", "month"],
        ["id"],
    )
    assert rows(valid.rows, "id") == [(n,) for n in good_ids]
    assert rows(rejected.rows) == [(n,) for n in (1, 2) if n not in good_ids]


@pytest.mark.parametrize("table", [PLAIN, MONTHLY], ids=lambda table: table.name)
def test_random_appends_and_upserts_match_reference_dict_and_are_readable_as_parquet(
    warehouse, spark, table
):
    def make_df(keys, value=None):
        records = [
            (key, key and (JANUARY, FEBRUARY, MARCH)[key % 3], value) for key in keys
        ]
        return create_local_df(
            spark, records, "id bigint, day date, value int"
        ).coalesce(1)

    rng, expected = random.Random(1), {}
    for step in range(7):
        *upsert_keys, delete_key = rng.sample(
            [None, 1, 2, 3, *range(100, 100 + step)], 3
        )
        with warehouse.change() as change:
            change.append(table, make_df([100 + step], step))
            upsert(
                change, table, make_df(upsert_keys, step), leaving=make_df([delete_key])
            )
        expected |= dict.fromkeys([100 + step, *upsert_keys], step)
        expected.pop(delete_key, None)
        result = rows(warehouse.read(table), "id", "value")
        assert (len(result), dict(result)) == (len(expected), expected)
        assert (
            rows(spark.read.parquet(*warehouse.folders(table)), "id", "value") == result
        )
    ((folders,),) = rows(upkeep.rewrite_table(spark, warehouse, table.name), "folders")
    assert (
        len(folders) <= 4
        and rows(spark.read.parquet(*folders), "id", "value") == result
    )


def test_small_changes_rewrite_only_affected_key_buckets(warehouse, frame, spark):
    warehouse.replace(PLAIN, spark.range(50_000).withColumn("day", lit(JANUARY)))
    with warehouse.change() as change:
        upsert(change, PLAIN, frame((0, MARCH)))
    buckets = set(warehouse.folders(PLAIN))
    with warehouse.change() as change:
        upsert(change, PLAIN, frame((1, MARCH)))
        delete_by_key(change, PLAIN, frame((2, None)))
    assert (
        len(buckets) == KEY_BUCKETS
        and 1 <= len(buckets - set(warehouse.folders(PLAIN))) <= 2
    )
    assert rows(warehouse.read(PLAIN).groupBy("day").count()) == [
        (JANUARY, 49_997),
        (MARCH, 2),
    ]


def test_monthly_write_avoids_small_files_with_many_shuffle_partitions(
    warehouse, spark
):
    with setting(spark, "spark.sql.shuffle.partitions", "260"):
        written_df = warehouse.replace(
            MONTHLY, spark.range(0, 500, 1, 20).withColumn("day", lit(JANUARY))
        )
    assert len(written_df.inputFiles()) == 1
