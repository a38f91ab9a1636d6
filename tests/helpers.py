"""Comparison helpers for test results."""

from __future__ import annotations

import math
import tempfile

import duckdb
import pandas as pd

TABLES = [
    "census_deaths", "apc_episodes", "op_appointments", "ae_attendances",
    "diagnosis_code_list", "cancer_codes", "cohort_uptake",
]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    a, e = rows(actual, columns), rows(expected, columns)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)


def write_tables(spark, src_dir, census_rows, apc_rows, op_rows):
    """A new data folder with the given persons and episodes and the code lists of ``src_dir``."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("diagnosis_code_list", "cancer_codes", "cohort_uptake", "ae_attendances"):
        spark.read.parquet(f"{src_dir}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    for name, rows in (("census_deaths", census_rows), ("apc_episodes", apc_rows), ("op_appointments", op_rows)):
        schema = spark.read.parquet(f"{src_dir}/{name}.parquet").schema
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def person(pid, dob, **kw):
    base = dict(final_nhs_number=pid, dob_census=dob, sex_census="2", region_code_census="E12000001",
                uresindpuk11_census="1", cen_pr_flag="1")
    if dob and len(dob) >= 10 and dob[:4].isdigit():
        base.update(dob_year_census=int(dob[:4]), dob_month_census=int(dob[5:7]), dob_day_census=int(dob[8:10]))
    base.update(kw)
    return base
