"""Replacing stored layers: refreshes, rebuilds and loads, also after runs that stopped."""

import json
from pathlib import Path

import pytest

from clinilake.operators.vocabulary import DOMAIN_NAMES
from clinilake.sources import storage


def folders(spark, root):
    return [n for n, _ in storage.list_dirs(spark, root) if n.startswith("gen-")]


def numbered(spark):
    return folders(spark, f"{storage.work_dir(spark)}/numbered")


def test_folders_of_other_processes_stay(spark, scratch):
    root = f"{scratch}/layer"
    Path(root, "gen-00000000000000000001-other").mkdir(parents=True)
    for _ in range(2):
        storage.publish(spark, root, lambda path: spark.range(3).write.parquet(f"{path}/t"))
    assert storage.leftovers(spark, root) == [f"{root}/gen-00000000000000000001-other"]
    assert not storage.discard(spark, scratch) and Path(scratch).exists()
