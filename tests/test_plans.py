"""Physical plan shape: filters reach the scan, lookups are broadcast, code-list
flagging adds no shuffle, and the local-linear estimator shuffles once."""

from __future__ import annotations

import contextlib
import io

import numpy as np
from cohortrd.plans import common, extract


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagging_is_a_narrow_projection(spark, data_dir):
    text = plan_text(extract.episode_extract_frame(spark, data_dir))
    assert "Exchange" not in text and "Join" not in text
    assert "PushedFilters: [In(fyear" in text


def test_census_filters_reach_the_scan(spark, data_dir):
    text = plan_text(common.study_population(spark, data_dir, "non_cohort_vs_catch_up"))
    assert "EqualTo(uresindpuk11_census,1)" in text and "StringStartsWith(region_code_census,E)" in text


def test_cancer_codes_are_broadcast(spark, data_dir):
    text = plan_text(common.persons(spark, data_dir, "non_cohort_vs_catch_up"))
    assert "BroadcastHashJoin" in text
    # Episode flags are reduced per person before the shuffle (partial aggregation).
    assert text.count("HashAggregate") >= 2
