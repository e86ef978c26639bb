"""Export-file jobs on the given tables, checked against Python's csv reader."""

import csv
import io
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from motionframe.plans import tables

FIELDS = ("user", "activity", "timestamp", "xaxis", "yaxis", "zaxis")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _expected(folder):
    rows = pq.read_table(os.path.join(folder, "header_csv_lines.parquet")).to_pylist()
    files = defaultdict(dict)
    for r in rows:
        files[r["file_name"]][r["line_no"]] = r["line"]
    scan, rejects = {}, {}
    for name, lines in files.items():
        if 1 not in lines:
            continue
        delim = "\t" if name.endswith(".tsv") else ","

        def fields(text):
            return next(csv.reader(io.StringIO(text), delimiter=delim, quotechar='"', doublequote=True))

        header = fields(lines[1].removeprefix("\ufeff"))
        for no, text in lines.items():
            if no == 1 or text == "":
                continue
            vals = fields(text)
            named = {}
            for f in FIELDS:
                i = header.index(f) if f in header else None
                named[f] = vals[i] if i is not None and i < len(vals) else None
            scan[(name, no)] = (len(vals), named)
            if len(vals) != len(header):
                rejects[(name, no)] = (len(vals), "short" if len(vals) < len(header) else "long")
    return scan, rejects


def test_header_scan_matches_csv_reader(spark, folder):
    scan, _ = _expected(folder)
    got = {(r.file_name, r.line_no): r for r in tables.csv_header_scan(spark, folder).collect()}
    assert got.keys() == scan.keys()
    for key, (count, named) in scan.items():
        r = got[key]
        assert r.field_count == count, key
        assert {f: getattr(r, f) for f in FIELDS} == named, key


def test_conversion_rejects_match_csv_reader(spark, folder):
    _, rejects = _expected(folder)
    got = {(r.file_name, r.line_no): (r.field_count, r.reason) for r in tables.csv_conversion_rejects(spark, folder).collect()}
    assert got == rejects
