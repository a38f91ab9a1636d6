"""Jobs that meet the whole census leave each task a share of it and count records without holding them."""

from __future__ import annotations

import re

import pytest

from cohortrd.plans import quality, rates

from .test_plans import plan_text


@pytest.mark.parametrize("job", [
    quality.linkage_conflict_rates, quality.episode_linkage_rate, quality.episode_date_anomalies, rates.setting_utilisation_by_cohort,
])
def test_census_is_shared_out(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    assert "ShuffledHashJoin" in text
    # Only small tables of counts may be sent to every task.
    sent = re.findall(r"\) BroadcastHashJoin\nLeft keys \[\d+\]: \[(.*?)\]", text)
    assert not [keys for keys in sent if "nhs" in keys]


@pytest.mark.parametrize("job", [quality.linkage_conflict_rates, quality.episode_linkage_rate])
def test_records_are_not_grouped_by_patient(spark, data_dir, job):
    keys = re.findall(r"Keys \[\d+\]: \[(.*?)\]", plan_text(job(spark, data_dir)))
    assert keys and not [k for k in keys if "nhs" in k]
