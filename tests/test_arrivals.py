"""Arrival-line parsing: reference SQL, invented edge cases and quarantine."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import arrivals as A
from tidemark.plans import arrivals_sql as AS
from tidemark.sources.arrivals import parse_lines


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables not present")
    con = duck_connection(root, ["arrival_lines"])
    assert_same_rows(A.parse_arrival_lines(spark, root), con.execute(AS.PARSE_ARRIVAL_LINES_SQL).df())


def test_edge_lines(spark):
    # Made-up arrival lines for this test only.
    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    lines = [
        ("f", 1, header + "\r"),
        ("f", 2, '7,1,"Doe, Mrs. Al (Bo"")""",female,14.9,0,0,A 1,50,B57 B59,S\r'),
        ("f", 3, ""),
        ("f", 4, "\r"),
        ("f", 5, '8,3,"Nocomma",male,,,,,,,'),
        ("f", 6, '9,3,"Open quote,male,1,0,0,T,1,,S'),
        ("f", 7, '10,3,"A, Mr. B",male,1,0,0,T,1,,S,extra'),
        ("f", 8, ',3,"A, Mr. B",male,1,0,0,T,1,,S'),
        ("f", 9, '11,x,"A, Mr. B",male,1,0,0,T,1,,S'),
        ("f", 10, '12,3,"A, Mr. B",male,1.5.1,0,0,T,1,,S'),
        ("f", 11, '13,3,"A, Mr. B",male,.5,0,0,T,1,,S\r\r'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert sorted(out) == [2, 5, 6, 7, 8, 9, 10, 11]
    assert out[2]["status"] == "ok" and out[2]["name"] == 'Doe, Mrs. Al (Bo")"'
    assert out[2]["age"] == 14.9 and out[2]["cabin"] == "B57 B59"
    assert out[5]["status"] == "ok" and out[5]["age"] is None and out[5]["embarked"] is None
    assert out[11]["status"] == "ok" and out[11]["age"] == 0.5 and out[11]["embarked"] == "S\r"
    for bad in (6, 7, 8, 9, 10):
        assert out[bad]["status"] == "quarantined" and out[bad]["passenger_id"] is None
