"""Tests for shuffle file cleanup, which limits disk usage during a replay at the live cadence."""

import gzip
import time
from pathlib import Path

import pytest
from logrove.execution import releasing_shuffles
from logrove.operators.features import sliding_features
from tests.support import time_at, make_log


def shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_shuffle_cleanup_config_is_restored_after_failure(spark):
    with pytest.raises(OSError, match="disk full"), releasing_shuffles(spark):
        raise OSError("disk full")
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
