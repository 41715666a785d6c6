"""Tables of many batches: a step costs no more than the batch it works on."""

import datetime as dt
import glob
import os
import random

from strata import schemas
from strata.sources import fs


def _bronze(spark, batches=3, tasks=4):
    """Made-up versions, each batch spread over all tasks."""
    rows = [(i, "a", None, "DE", dt.datetime(2025, 1, 1), i, i % batches + 1) for i in range(24)]
    return spark.createDataFrame(rows, schemas.BRONZE_VERSIONS).repartition(tasks)


def test_names_of_a_folder_are_exact(spark, workdir):
    names = ["a=1", "b, c", "{d}", "e%20f", ".g"]
    for name in names:
        os.makedirs(os.path.join(workdir, name))
    assert sorted(fs.list_names(spark, workdir)) == sorted(names)
    assert fs.list_names(spark, os.path.join(workdir, "a=1")) == fs.list_names(spark, os.path.join(workdir, "none")) == []
