"""Parsing of raw CSV sheets, checked against a brute-force parser built on
Python's csv module that applies the same acceptance rules."""

import csv
import datetime as dt
import io
import re

import pytest

from cellar.columns import LAB_SHEET_ORDER
from cellar.plans.uploads import ACCEPTED_COLUMNS, first_copies, parsed_uploads
from cellar.sources.uploads import FIELD_PATTERN

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")

# Made-up laboratory sheets for the test.
LAB = "fixed acidity,volatile acidity,citric acid,residual sugar,chlorides,free sulfur dioxide,total sulfur dioxide,density,pH,sulphates,alcohol"
ROW = "6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17,0.49,12.3"
SNAKE = ",".join(LAB_SHEET_ORDER)
BODIES = {
    1: f"sample id,{LAB},quality,sample date\n101,{ROW},5,1/2/2024\n102,{ROW},6,12/31/2023\n",
    2: f"{SNAKE},quality\r\n{ROW},5\r\n{ROW},\r\n{ROW},x",
    3: "Alcohol,Fixed Acidity,Volatile Acidity,Citric Acid,Residual Sugar,Chlorides,Free Sulfur Dioxide,"
       "Total Sulfur Dioxide,Density,PH,Sulphates,Note\n"
       '12.3,6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17,0.49,"said ""fine"", re-run\nnext line"\n'
       "9.5,6.1,0.33,0.25,4.2,n/a,21,87,0.9931,3.17,0.49,\n"
       '9.6,6.1,0.33,0.25,4.2,"1,2",21,87,0.9931,3.17,0.49,ok\n'
       "9.7,6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17\n",
    4: LAB.replace(",", ";") + "\n" + ROW.replace(",", ";") + "\n",
    5: f"{SNAKE}\n",
    6: "fixed_acidity,quality\n6.1,5\n",
    7: f"{SNAKE},sample_id\n{ROW.replace('6.1', ' 6.1 ')},\n{ROW.replace('12.3', 'NaN')},abc\n",
    8: f"note,{SNAKE}\n,{ROW}\n,,{ROW}\n",
}


def brute_force(upload_id, body):
    records = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
    if not records:
        return [], ["missing"]
    header = [h.strip().lower().replace(" ", "_") for h in records[0]]
    missing = sorted(c for c in LAB_SHEET_ORDER if c not in header)
    accepted, reasons = [], []
    for line_no, rec in enumerate(records[1:], start=1):
        def cell(name):
            return rec[header.index(name)] if name in header and header.index(name) < len(rec) else None
        if missing:
            reasons.append((line_no, "missing_columns"))
            continue
        if len(rec) != len(header):
            reasons.append((line_no, "field_count"))
            continue
        feats = [cell(c).strip() for c in LAB_SHEET_ORDER]
        if not all(DECIMAL.match(v) for v in feats):
            reasons.append((line_no, "bad_feature"))
            continue
        q = cell("quality")
        q = None if q is None or q.strip() == "" else q.strip()
        if q is not None and not INTEGER.match(q):
            reasons.append((line_no, "bad_quality"))
            continue
        date = cell("sample_date")
        date = None if date is None or date.strip() == "" else dt.datetime.strptime(date.strip(), "%m/%d/%Y").date()
        ref, note = cell("sample_id"), cell("note")
        accepted.append(
            (upload_id, line_no, 1, ref or None, *[float(v) for v in feats],
             None if q is None else int(q), date, note or None)
        )
    return accepted, missing


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [(i, 1, f"sheet_{i}.csv", dt.datetime(2024, 1, i), body) for i, body in BODIES.items()]
    return spark.createDataFrame(rows, "upload_id bigint, winery_id bigint, file_name string, received_at timestamp, body string")


def test_accepted_records_match_brute_force(uploads):
    sheets, records = parsed_uploads(uploads)
    ours = sorted(tuple(r) for r in records.filter("reason is null").select(*ACCEPTED_COLUMNS).collect())
    expected = sorted(row for i, b in BODIES.items() for row in brute_force(i, b)[0])
    assert ours == expected


def test_rejections_and_missing_columns(uploads):
    sheets, records = parsed_uploads(uploads)
    reasons = {(r["upload_id"], r["line_no"]): r["reason"] for r in records.filter("reason is not null").collect()}
    assert reasons[(2, 3)] == "bad_quality"
    assert reasons[(3, 2)] == "bad_feature" and reasons[(3, 3)] == "bad_feature"
    assert reasons[(3, 4)] == "field_count"
    assert reasons[(7, 2)] == "bad_feature"
    missing = {r["upload_id"]: r["missing_columns"] for r in sheets.collect()}
    assert missing[4] == sorted(LAB_SHEET_ORDER)
    assert missing[6] == sorted(c for c in LAB_SHEET_ORDER if c != "fixed_acidity")
    assert missing[1] == []
    counts = {r["upload_id"]: r["records"] for r in sheets.collect()}
    assert counts[5] == 0 and counts[3] == 4 and counts[2] == 3


def test_quoted_note_keeps_commas_quotes_and_line_breaks(uploads):
    _, records = parsed_uploads(uploads)
    note = records.filter("upload_id = 3 and line_no = 1").first()["note"]
    assert note == 'said "fine", re-run\nnext line'


def test_resends_count_once_under_the_earliest_copy(spark):
    # Made-up re-sent sheets for the test.
    rows = [
        (10, 1, "a.csv", dt.datetime(2024, 1, 5), "x"),
        (11, 1, "a.csv", dt.datetime(2024, 1, 3), "x"),
        (12, 1, "a.csv", dt.datetime(2024, 1, 3), "x"),
        (13, 1, "a.csv", dt.datetime(2024, 1, 3), "x "),
        (14, 2, "a.csv", dt.datetime(2024, 1, 1), "x"),
    ]
    df = spark.createDataFrame(rows, "upload_id bigint, winery_id bigint, file_name string, received_at timestamp, body string")
    groups = {r["first"]["upload_id"]: r["copies"] for r in first_copies(df).collect()}
    assert groups == {11: 3, 13: 1, 14: 1}


def test_records_are_divided_into_fields_once(spark, capsys):
    """However many cells and conditions read them."""
    uploads = spark.createDataFrame([(i, 1, body) for i, body in BODIES.items()], "upload_id long, winery_id long, body string")
    parsed_uploads(uploads)[1].where("reason is null and quality between 0 and 10 and alcohol > 9").explain()
    assert capsys.readouterr().out.count(FIELD_PATTERN) == 2  # the header's fields and those of the other records
