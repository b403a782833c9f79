"""The shared work folder comes from the session's checkpoint folder."""

from tradestat.session import checkpoint_root, new_work_folder


def test_work_folders_live_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_existing_checkpoint_folder_is_used(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "shared"))
    try:
        assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
        assert str(tmp_path / "shared") in checkpoint_root(spark)
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)
