"""Audits, totals and records over hand-written harvest reports with invented values."""

from __future__ import annotations

import datetime
import json

import pytest

from tests import reports_xml as X
from timberline.operators import features as FE

GRAN = [(1, "Gran")]


def _stem(key, volume=0.5, **kw):
    return X.stem(key, 1, 200, [(400, [("m3sub", volume)])], **kw)


def test_split_repeats_whatever_order_rows_arrive_in(spark):
    points = spark.range(500).selectExpr("cast(id as string) label", "array(double(id)) features")
    forth = points.coalesce(1).sortWithinPartitions("label")
    back = points.orderBy("features", ascending=False).coalesce(1)
    first, second = (sorted(map(str, FE.train_test_split(x).collect())) for x in (forth, back))
    assert first == second
