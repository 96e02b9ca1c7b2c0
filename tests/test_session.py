"""The scratch folder: taken from the session, and only this process's folders are removed."""

import os

from meterwise.session import materialize, remove_scratch, scratch_location, scratch_root


def test_scratch_under_checkpoint_dir(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    df = materialize(spark.range(5), "probe")
    assert [p for p in scratch_location(df)]
    assert all(p.startswith(root) for p in scratch_location(df))


def test_remove_only_own_scratch(spark, workdir):
    foreign = os.path.join(workdir, "keep-me")
    os.makedirs(foreign)
    remove_scratch(spark, [foreign])
    assert os.path.isdir(foreign)
    df = materialize(spark.range(5), "probe")
    own = scratch_location(df)
    remove_scratch(spark, own)
    for p in own:
        assert not os.path.exists(p.split(":", 1)[-1] if p.startswith("file:") else p)
