"""Title history, files staged as they arrive, and the account of their records."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from reelhouse.plans.profile import profile_batches
from reelhouse.sources.storage import VersionedStore
from reelhouse.sources.tables import CATALOG_COLUMNS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_profile_of_a_small_batch(spark):
    frame = spark.createDataFrame([(1, "b", 5), (1, "a", None), (1, " ", 5), (1, "", 12), (1, None, 12), (2, None, 7)],
                                  "batch int, name string, year int")
    got = {(r.batch_id, r.column_name): tuple(r)[2:] for r in profile_batches(frame, F.col("batch"), ("name", "year")).collect()}
    assert got == {(1, "name"): (5, 1, 2, 4, 0, 1, "", 1), (1, "year"): (5, 1, 0, 2, 1, 2, "12", 2),
                   (2, "name"): (1, 1, 0, 0, None, None, None, None), (2, "year"): (1, 0, 0, 1, 1, 1, "7", 1)}
