"""The episode store after single deliveries, in any order, equals the store built at once."""

from __future__ import annotations

from cohortrd.plans import common, store


def test_deliveries_in_any_order(spark, odd_dir):
    whole = store.current_episode_store(spark, odd_dir, name="whole_store", years=[2014, 2015, 2016])
    assert whole.where("revised = 1").count() > 0
    store.current_episode_store(spark, odd_dir, name="growing_store", years=[2016])
    for year in (2014, 2015, 2014):
        grown = store.take_in_delivery(spark, odd_dir, year, name="growing_store")
    assert grown.exceptAll(whole).isEmpty() and whole.exceptAll(grown).isEmpty()


def test_linking_the_store_moves_no_episodes(spark, odd_dir):
    episodes = store.current_episode_store(spark, odd_dir, name="linked_store")
    people = common.census(spark, odd_dir).selectExpr("final_nhs_number AS newnhsno", "dob_census")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = episodes.join(people, "newnhsno")._jdf.queryExecution().sparkPlan().toString()
        executed = episodes.join(people, "newnhsno")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and executed.count("Exchange hashpartitioning") == 1
