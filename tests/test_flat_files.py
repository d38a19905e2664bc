"""Monthly CSV delivery files load like the Parquet table, every value read as text."""

from __future__ import annotations

import os
import tempfile

import pytest

from dashlake.jobs import ports as port_jobs
from dashlake.plans import ports
from dashlake.sources.tables import read_flat_file


def test_csv_deliveries_are_typed_and_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = [c for c in ports.RAW_COLUMNS if c != "source_file"]
    # Made-up delivery rows: padding, a blank name, a bad count and an unparsable date.
    good = {c: "1" for c in header}
    good.update(date="2020-01-31", year="2020", month="1", day="31", portid=" p1 ", portname=" Alpha ",
                country="Atlantis", ISO3="atlx", portcalls=" 7 ", ObjectId="10")
    blank = dict(good, portname="  ", ObjectId="11")
    bad = dict(good, date="2020-13-45", portcalls="3.7", ObjectId="12")
    for name, rows in (("ports_2020-01.csv", [good, blank]), ("ports_2020-02.csv", [bad, good])):
        with open(os.path.join(folder, name), "w") as f:
            f.write(",".join(header) + "\n")
            for r in rows:
                f.write(",".join(r[c] for c in header) + "\n")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = port_jobs.load_port_csv_files(spark, folder, out)
    clean = spark.read.parquet(paths["clean"]).collect()
    assert len(clean) == 2
    assert {r.source_file for r in clean} == {"ports_2020-01.csv", "ports_2020-02.csv"}
    first = clean[0]
    assert (first.port_id, first.port_name, first.iso3, first.portcalls) == ("p1", "Alpha", "ATL", 7)
    reasons = sorted(r.reason for r in spark.read.parquet(paths["quarantine"]).collect())
    assert reasons == ["date_null", "port_name_null"]
    nulls = {r.column_name: r.null_count for r in spark.read.parquet(paths["load_nulls"]).collect()}
    assert nulls["portcalls"] == 1 and nulls["activity_date"] == 1


def test_columns_are_found_by_name_and_file_names_kept_per_row(spark):
    """Made-up deliveries: one with its columns reversed, one that names its own source file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = [c for c in ports.RAW_COLUMNS if c != "source_file"]
    row = dict.fromkeys(header, "1") | {"date": "2020-01-31", "portid": "p1", "portname": "Alpha", "country": "Atlantis", "ISO3": "ATL"}
    files = {"plain.csv": (header, row), "reversed.csv": (header[::-1], row), "named.csv": ([*header, "source_file"], row | {"source_file": "own.csv"})}
    for name, (columns, values) in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(",".join(columns) + "\n" + ",".join(values[c] for c in columns) + "\n")
    paths = port_jobs.load_port_csv_files(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    clean = spark.read.parquet(paths["clean"]).collect()
    assert {r.source_file for r in clean} == {"plain.csv", "reversed.csv", "own.csv"}
    assert {(r.port_id, r.port_name, r.country) for r in clean} == {("p1", "Alpha", "Atlantis")}


def test_wide_files_keep_their_last_column_and_headless_ones_fail(spark):
    """A made-up file with a wanted column at place 90, and one that starts with data."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = [c for c in ports.RAW_COLUMNS if c not in ("source_file", "portname")]
    columns = [*header, *(f"extra{i}" for i in range(89 - len(header))), "portname"]
    row = dict.fromkeys(columns, "1") | {"date": "2020-01-31", "portid": "p1", "portname": '"Alpha, inner"'}
    line = ",".join(row[c] for c in columns) + "\n"
    with open(os.path.join(folder, "wide.csv"), "w") as f:
        f.write(",".join(f'"{c}"' for c in columns) + "\n" + line)
    read = lambda: read_flat_file(spark, folder, ports.RAW_COLUMNS, "source_file").collect()
    assert [(r.portname, r.source_file) for r in read()] == [("Alpha, inner", "wide.csv")]
    with open(os.path.join(folder, "headless.csv"), "w") as f:
        f.write(line)
    with pytest.raises(Exception, match="no header row in .*headless.csv"):
        read()
