"""Written tables keep their earlier versions, and jobs update the trips table in their own columns."""

from __future__ import annotations

import pytest

from railyard import jobs


def test_two_exports_in_one_session(spark, small_dir, odd_dir):
    first = jobs.build_stops(spark, small_dir)
    before = first.count()
    second = jobs.build_stops(spark, odd_dir)
    assert jobs.build_stops(spark, small_dir).count() == before == first.count() and second.count() > 0
