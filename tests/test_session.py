import tempfile
from unittest.mock import Mock

import pytest

from filingwake.scratch import SHARED_DIR_CONFIG_KEY, new_scratch_path, get_shared_dir
from filingwake.session import DEFAULTS, apply_defaults
from tests.support import settings


def session_stub(master, shared_dir=None):
    stub = Mock(conf={SHARED_DIR_CONFIG_KEY: shared_dir})
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_cluster_session_uses_configured_shared_dir():
    cluster_session = session_stub("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/filingwake/job-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(session_stub(master))


def test_local_session_defaults_to_temp_dir():
    assert get_shared_dir(session_stub("local[2]")).startswith(tempfile.gettempdir())


def test_defaults_apply_only_to_unset_config_keys(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {config_key: "77m"}):
        apply_defaults(spark)
        assert spark.conf.get(config_key) == "77m"
        spark.conf.unset(config_key)
        apply_defaults(spark)
        assert spark.conf.get(config_key) == DEFAULTS[config_key]
