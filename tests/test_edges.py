"""Edge rows built in the test: band edges, unreadable birth dates, deaths around
the start age, dirty codes. All persons, ids and codes here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortrd.functions.dates import parse_date_text
from cohortrd.operators.linkage import in_follow_up
from cohortrd.plans import extract, persons

from .helpers import person, write_tables


@pytest.fixture(scope="module")
def edge_dir(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    census = [
        person("0000000001", "1987-09-01 00:00:00"),               # first day of the window
        person("0000000002", "1992-08-31"),                        # last day of the window
        person("0000000003", "1987-08-31T00:00:00.000"),           # one day before it
        person("0000000004", None),                                # no birth date
        person("0000000005", "not a date"),                        # unreadable
        person("0000000006", "1990-01-01 00:00:00", dod_deaths=dt.date(2012, 1, 1), ageinyrs_deaths=22),
        person("0000000007", "1990-01-01 00:00:00", dod_deaths=dt.date(2015, 6, 1), ageinyrs_deaths=25,
                fic10und_deaths="c539", fic10men3_deaths="C210"),
        person("0000000008", "1990-01-01 00:00:00", sex_census="1"),
        person("0000000009", "1990-01-01 00:00:00", region_code_census="W15000001"),
    ]
    apc = [
        dict(newnhsno="0000000001", epikey="1", fyear=2015, epistart=dt.date(2015, 1, 1), epiend=dt.date(2015, 1, 2),
             procode="RAA", diag_4_01=" n871 "),          # padded lower case dysplasia code: matches
        dict(newnhsno="0000000002", epikey="2", fyear=2018, epistart=dt.date(2018, 1, 1), epiend=dt.date(2018, 1, 2),
             procode="RAA", diag_4_01="N87"),             # three characters only: no match
        dict(newnhsno="0000000007", epikey="3", fyear=2014, epistart=dt.date(2014, 3, 1), epiend=dt.date(2014, 3, 1),
             procode="RAA", diag_4_05="C5391"),          # first four characters match
        dict(newnhsno="  ", epikey="4", fyear=2014, epistart=dt.date(2014, 3, 1), procode="RAA", diag_4_01="C530"),
        dict(newnhsno="0000000001", epikey="5", fyear=2008, epistart=dt.date(2008, 3, 1), procode="RAA", diag_4_01="C530"),
    ]
    op = [
        dict(newnhsno="0000000001", attendkey="6", fyear=2016, apptdate=dt.date(2016, 5, 1), procode="RAB",
             diag_4_01="N871-"),
        dict(newnhsno=None, attendkey="7", fyear=2016, apptdate=dt.date(2016, 5, 1), procode="RAB"),
    ]
    return write_tables(spark, src, census, apc, op)


def test_population_edges(spark, edge_dir):
    ids = {r[0] for r in persons.select_study_population(spark, edge_dir).collect()}
    assert ids == {"0000000001", "0000000002", "0000000007"}


def test_extract_drops_blank_ids_and_other_years(spark, edge_dir):
    rows = {r["episode_identifier"]: r for r in extract.episode_extract(spark, edge_dir).collect()}
    assert set(rows) == {"1", "2", "3", "6"}
    assert rows["1"]["cervical_dysplasia_flag"] == 1
    assert rows["2"]["cervical_dysplasia_flag"] == 0
    assert rows["3"]["cervical_cancer_flag"] == 1
    assert rows["6"]["cervical_dysplasia_flag"] == 1


def test_person_outcomes_on_edges(spark, edge_dir):
    got = {r["final_nhs_number"]: r for r in persons.person_dataset(spark, edge_dir).collect()}
    # Person 1 was 27 at the 2015 episode: inside follow-up [23, 30).
    assert got["0000000001"]["cerv_dysp"] == 1
    # Person 7: cancer episode at 24, death at 25 with a lower-case C53 cause.
    p7 = got["0000000007"]
    assert p7["cerv_can"] == 1
    assert p7["underlying_code"] == "C53"
    assert p7["cause_death"] == "Death: Other"  # the list holds C530..C539, not the stem
    assert p7["cerv_canc_death"] == 1 and p7["anal_canc_death"] == 1
    assert p7["any_other_noncanc_death"] == 1


def test_follow_up_window_is_half_open(spark):
    df = spark.createDataFrame([(23.0,), (29.999,), (30.0,), (None,)], "age double").withColumns(
        {"fu_lo": F.lit(23.0), "fu_hi": F.lit(30.0)}
    )
    assert [r[0] for r in df.select(in_follow_up(F.col("age"))).collect()] == [1, 1, 0, 0]


def test_birth_date_formats(spark):
    df = spark.createDataFrame(
        [("1990-02-03",), ("1990-02-03 00:00:00",), ("1990-02-03T00:00:00.000",), ("1990-02-30",), ("x",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got[:3] == [dt.date(1990, 2, 3)] * 3 and got[3:] == [None, None, None]


def test_birth_date_quarantine_reasons(spark, edge_dir):
    got = {r["final_nhs_number"]: r["reason"] for r in persons.birth_date_quarantine(spark, edge_dir).collect()}
    assert got["0000000004"] == "unparseable" and got["0000000005"] == "unparseable"
    assert "0000000001" not in got


def test_any_white_space_is_trimmed(spark, edge_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    day = dt.date(2015, 3, 1)
    folder = write_tables(spark, src, [person("1", None, dod_deaths=day, fic10und_deaths="\tc5 ")], [
        dict(newnhsno="\t \n", epikey="1", fyear=2015, epistart=day, procode="RAA"),
        dict(newnhsno="1", epikey="2", fyear=2015, epistart=day, procode="RAA", diag_4_01="\tn871\r\n"),
    ], [])
    (row,) = extract.episode_extract(spark, folder).collect()
    assert (row.episode_identifier, row.cervical_dysplasia_flag) == ("2", 1)
    assert [tuple(r) for r in extract.episode_id_quarantine(spark, folder).where("setting = 'APC'").collect()] == [("APC", "1", 2015, "blank_id")]
    # Some code of the list starts with this short cause.
    assert [tuple(r) for r in persons.unmatched_cause_codes(spark, folder).collect()] == [("C5", 1, True)]


def test_flags_run_in_generated_code(spark, data_dir):
    from cohortrd.plans import common

    plan = common.flagged_episodes(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_overlap" in plan and "lambda" not in plan


def test_lookup_csv_with_bom_crlf_and_no_final_newline(spark):
    from cohortrd.sources.lookups import validated_code_list
    from cohortrd.sources.tables import CODE_LIST_SCHEMA, read_lookup_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "codes.csv")
    # A made-up code list: byte order mark, CRLF line ends, a repeated line,
    # a malformed code, and no newline after the last line.
    text = "﻿Name,Code\r\nCERVICAL_CANCER,C530\r\nCERVICAL_CANCER, c530 \r\nANAL_CANCER,C2\r\nCERVICAL_DYSPLASIA,N871"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    got = sorted(tuple(r) for r in validated_code_list(read_lookup_csv(spark, path, CODE_LIST_SCHEMA)).collect())
    assert got == [("CERVICAL_CANCER", "C530"), ("CERVICAL_DYSPLASIA", "N871")]
