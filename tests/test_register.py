"""The stem register, restatements, refresh plan, areas and volume functions, with results worked out by hand.

All reports are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import reports_xml as X
from timberline.functions.stems import stem_digest
from timberline.operators import areas as AR
from timberline.plans import register

GRAN = [(1, "Gran")]


def _stem(key, dbh=200, volume=0.5, **kw):
    return X.stem(key, 1, dbh, [(400, [("m3sub", volume)])], **kw)


def test_a_hull_of_hulls_is_the_hull():
    points = np.random.default_rng(2).normal(size=(500, 2)).round(2)
    parts = np.concatenate([AR.hull(points[i::7]) for i in range(7)])
    assert AR.hull(parts).tolist() == AR.hull(points).tolist() and len(AR.hull(points)) < 40


def test_register_jobs_agree_with_each_other(spark, sf0001):
    current = register.current_stems(spark, sf0001)
    restated = register.volume_restatements(spark, sf0001)
    last = restated.agg(F.max("as_of")).first()[0]
    assert restated.where(F.col("as_of") == last).agg(F.sum("stems")).first()[0] == current.count()
