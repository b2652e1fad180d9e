"""Extract parsing and validation against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aeris.schema import MEASURES, NULL_TOKENS, RAW_COLUMNS, TEXT_COLUMNS
from aeris.sources import extracts as ex

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
DATETIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def _valid_ts(v: str) -> bool:
    if not DATETIME.match(v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def reference_parse(rows, validate_timestamps=True):
    """(loaded rows, rejected (file, line, reason)) from (file_name, line_no, line).

    Without ``validate_timestamps`` a line with a bad timestamp but numeric
    measures is still loaded, as the plain scan does.
    """
    files = defaultdict(dict)
    for f, n, line in rows:
        files[f][n] = line
    accepted, rejected = [], []
    for f, lines in files.items():
        header = _fields(lines[1]) if 1 in lines else None
        for n, line in sorted(lines.items()):
            if n == 1 or line == "":
                continue
            fields = _fields(line) if line else [""]
            if header is None or any(c not in header for c in RAW_COLUMNS):
                rejected.append((f, n, "missing_column"))
                continue
            if len(fields) != len(header):
                rejected.append((f, n, "field_count"))
                continue
            val = {c: fields[header.index(c)] for c in RAW_COLUMNS}
            val = {c: (None if v in NULL_TOKENS else v) for c, v in val.items()}
            bad_num = any(val[m] is not None and not NUMBER.match(val[m]) for m in MEASURES)
            if val["timestamp"] is not None and not _valid_ts(val["timestamp"]):
                rejected.append((f, n, "bad_timestamp"))
                if validate_timestamps or bad_num:
                    continue
            elif bad_num:
                rejected.append((f, n, "bad_number"))
                continue
            typed = [val[c] if c in TEXT_COLUMNS or val[c] is None else float(val[c]) for c in RAW_COLUMNS]
            accepted.append((f, n, *typed))
    return accepted, rejected


# Made-up extract files for the test: reordered, quoted, extra and missing columns,
# every NULL spelling, cut-short and malformed lines, repeats and a trailing empty line.
HEADER = ",".join(RAW_COLUMNS)
MADE_UP = {
    "extract_2025-11-02_a.csv": [
        HEADER,
        'ST000001,urban,2025-11-01 00:00:00,12.5,20,30,40,5,0.5,10.2,55.1',
        '"ST000002",URBAN,2025-11-01 01:00:00,NA,N/A,null,NaN,,0.4,9.9,50',
        '"ST000002",URBAN,2025-11-01 01:00:00,NA,N/A,null,NaN,,0.4,9.9,50',
        ' ST000003 ,Urban ,2025-11-01 02:00:00,1e-05,-3.5,.5,+4,5,0.5,10,55',
        'ST000004,urban,2025-02-30 10:00:00,1,2,3,4,5,6,7,8',
        'ST000004,urban,2025-11-01T10:00:00Z,1,2,3,4,5,6,7,8',
        'ST000004,urban,2025-11-01 10:00:00,1,2,3,4,5,6,7',
        'ST000004,urban,2025-11-01 10:00:00,12a,2,3,4,5,6,7,8',
        '"ST,000005",urban,2025-11-01 11:00:00,1,2,3,4,5,6,7,8',
        "",
    ],
    "extract_2025-11-03_b.csv": [
        "humidity,pm25,station_id,qc_flag,timestamp,station_type,pm10,no2,o3,so2,co,temperature",
        '55,30.1,ST000006,ok,2025-11-02 00:00:00,traffic,40,50,60,7,0.8,12',
        '56,,ST000006,bad,2025-11-02 01:00:00,traffic,41,51,61,7,0.8,12',
    ],
    "extract_2025-11-04_c.csv": [
        "station_id,station_type,timestamp,pm25,pm10,no2,o3,so2,temperature,humidity",
        "ST000007,urban,2025-11-03 00:00:00,1,2,3,4,5,6,7",
    ],
}


def _made_up_lines(spark):
    rows = [(f, i + 1, line) for f, lines in MADE_UP.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), rows


def _sort_key(t):
    return tuple("" if x is None else str(x) for x in t)


def _check(spark, lines_df, rows):
    for validate in (True, False):
        exp_ok, exp_bad = reference_parse(rows, validate)
        got_ok = [tuple(r) for r in ex.scan_extracts(lines_df, validate).collect()]
        assert sorted(got_ok, key=_sort_key) == sorted(exp_ok, key=_sort_key)
    got_bad = sorted(tuple(r) for r in ex.quarantine(lines_df).select("file_name", "line_no", "reason").collect())
    assert got_bad == sorted(exp_bad)


def test_made_up_extracts(spark):
    lines_df, rows = _made_up_lines(spark)
    _check(spark, lines_df, rows)
    bad = {(r["line_no"]): r["reason"] for r in ex.quarantine(lines_df).where("file_name like '%_a.csv'").collect()}
    assert bad == {6: "bad_timestamp", 7: "bad_timestamp", 8: "field_count", 9: "bad_number"}
    ok = {r["line_no"]: r for r in ex.scan_extracts(lines_df, True).collect() if r["file_name"].endswith("_a.csv")}
    plain = {r["line_no"] for r in ex.scan_extracts(lines_df).collect() if r["file_name"].endswith("_a.csv")}
    assert plain - set(ok) == {6, 7}
    assert ok[3]["station_id"] == "ST000002" and ok[3]["pm25"] is None and ok[3]["so2"] is None
    assert ok[5]["station_id"] == " ST000003 " and ok[5]["pm25"] == 1e-05
    assert ok[10]["station_id"] == "ST,000005"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_extracts_match_reference(spark, data_root, folder):
    path = f"{data_root}/{folder}/extract_lines.parquet"
    lines_df = spark.read.parquet(path)
    rows = [tuple(r) for r in lines_df.collect()]
    _check(spark, lines_df, rows)


def test_inventory_and_drift(spark):
    lines_df, rows = _made_up_lines(spark)
    inv = {r["file_name"]: r for r in ex.file_inventory(lines_df).collect()}
    a = inv["extract_2025-11-02_a.csv"]
    assert a["extract_date"] == dt.date(2025, 11, 2)
    assert a["data_lines"] == 9 and a["repeated_lines"] == 1
    assert a["stations"] == 5
    drift = {r["file_name"]: r for r in ex.schema_drift(lines_df).collect()}
    assert "extract_2025-11-02_a.csv" not in drift
    b = drift["extract_2025-11-03_b.csv"]
    assert b["missing"] == [] and b["extra"] == ["qc_flag"] and b["reordered"] is True
    c = drift["extract_2025-11-04_c.csv"]
    assert c["missing"] == ["co"] and c["extra"] == [] and c["reordered"] is False


def test_all_columns_scan_keeps_extras(spark):
    lines_df, _ = _made_up_lines(spark)
    wide = ex.scan_extracts_all_columns(lines_df)
    assert wide.columns[2:13] == RAW_COLUMNS and "qc_flag" in wide.columns
    assert dict(wide.dtypes)["qc_flag"] == "string"
    assert wide.where("qc_flag = 'ok'").count() == 1


def test_a_folder_of_files_reads_as_numbered_lines(spark, scratch):
    # Made-up extracts: a long one that is read in parts, one with other column names, and one with its columns turned round.
    long = [",".join(RAW_COLUMNS)] + [f"ST{i:06d},urban,2025-12-09 10:00:00,{i}.5,,,,,,," for i in range(3000)]
    files = {
        "extract_2025-12-09.csv": long,
        "extract_2025-12-10.csv": [",".join(RAW_COLUMNS).replace("pm25", "PM25"), "ST1,urban,2025-12-10 10:00:00,1,,,,,,,"],
        "extract_2025-12-11.csv": [",".join(reversed(RAW_COLUMNS)), ",,,,,,,7.5,2025-12-11 10:00:00,rural,ST1"],
    }
    os.mkdir(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = ex.read_extract_files(spark, f"{scratch}/in")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {(r["file_name"].split("/")[-1], r["line_no"], r["line"]) for r in lines.collect()}
    assert got == {(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)}
    scanned = ex.scan_extracts(lines).groupBy(ex.extract_date_of(F.col("file_name")).alias("day")).agg(F.count("*").alias("n"), F.max("pm25").alias("top"))
    assert {(r["day"].day, r["n"], r["top"]) for r in scanned.collect()} == {(9, 3000, 2999.5), (11, 1, 7.5)}


def test_a_missing_file_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        ex.read_extract_files(spark, f"{scratch}/none.csv")
