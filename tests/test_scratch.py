"""Tests that intermediate results use the shared checkpoint directory and each job cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerstar.scratch import materialize, scratch_folder, scratch_scope
from ledgerstar.session import run_concurrently


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    out_of_scope_df = materialize(spark.range(3), "outside")
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3), "inside")
        run_concurrently(spark, [lambda: materialize(spark.range(3), "beside")])
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert out_of_scope_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "step")
