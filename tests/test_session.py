from starsieve.session import ensure_checkpoint_dir, work_path


def test_work_paths_live_under_the_session_checkpoint_folder(spark):
    root = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == root
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/starsieve/job-")
