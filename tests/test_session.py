"""The shared folder that jobs write their tables to."""

from __future__ import annotations

from hearthstat.session import materialize, save_and_reload, shared_dir


def test_a_cluster_may_share_a_folder_by_its_plain_path(spark, monkeypatch):
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert folder.startswith("/")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert shared_dir(spark) == folder
    for written in (materialize(spark, spark.range(3), "numbers"), save_and_reload(spark, spark.range(3), "numbers")):
        assert sorted(r.id for r in written.collect()) == [0, 1, 2]
        assert all(f.startswith(f"file://{folder}/") for f in written.inputFiles())
