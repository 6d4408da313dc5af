"""Session helpers: the shared folder comes from the session's setting; cluster settings scale with cores."""

from __future__ import annotations

from fareindex.plans.common import store_path
from fareindex.session import RECOMMENDED_CONF, cluster_conf, shared_dir, table_path


def test_shared_dir_is_the_checkpoint_setting(spark):
    folder = shared_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert table_path(spark, "a", "b").startswith(folder + "/tables/")


def test_store_paths_differ_per_input_folder(spark, tmp_path):
    a = store_path(spark, str(tmp_path / "one"), "t")
    b = store_path(spark, str(tmp_path / "two"), "t")
    assert a != b and a.endswith("/t") and b.endswith("/t")
    assert store_path(spark, str(tmp_path / "one"), "t") == a


def test_cluster_conf_sizes_partitions_from_cores():
    conf = cluster_conf(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "200"
    assert all(k in conf for k in RECOMMENDED_CONF)
    assert conf["spark.ui.enabled"] == "false"
