import json
import re

import pytest

from adsight.operators import prices
from adsight.plans import price_reports as q
from support import check_against_sql, rows_of


def _python_is_object(line):
    try:
        doc = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def _repair(text):
    kept = re.sub(r"[^0-9.]", "", text)
    if "." in kept:
        head, tail = kept.split(".", 1)
        kept = head + "." + tail.replace(".", "")
    return None if kept in ("", ".") else float(kept)


def _expected_record(doc):
    out = dict(doc)
    if "price" in out:
        p = out["price"]
        if isinstance(p, bool) or isinstance(p, (int, float)):
            out["price"] = float(p)
        elif isinstance(p, str):
            r = _repair(p)
            if r is not None:
                out["price"] = r
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_status_and_audit_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(q.price_repair_status(spark, path), path, q.PRICE_REPAIR_STATUS_SQL)
    check_against_sql(q.price_cleaning_audit(spark, path), path, q.PRICE_CLEANING_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_repaired_records_match_python_json(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{path}/review_lines.parquet").collect()
    expected = {}
    for line_no, line in lines:
        doc = _python_is_object(line)
        if doc is not None:
            expected[line_no] = _expected_record(doc)
    got = {r.line_no: json.loads(r.record) for r in q.review_price_repair(spark, path).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == expected[k], k


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_line_scan_matches_python_json(spark, request, folder):
    path = request.getfixturevalue(folder)
    kinds = {"rating": "number", "helpful_vote": "int", "timestamp": "int", "verified_purchase": "bool"}

    def typed(doc, name):
        v = doc.get(name)
        kind = kinds.get(name, "str")
        if kind == "number":
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        if kind == "int":
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        if kind == "bool":
            return v if isinstance(v, bool) else None
        return v if isinstance(v, str) else None

    names = ["user_id", "parent_asin", "asin", "rating", "helpful_vote", "verified_purchase", "timestamp",
             "title", "text"]
    expected = {}
    for line_no, line in spark.read.parquet(f"{path}/review_lines.parquet").collect():
        doc = _python_is_object(line)
        if doc is not None:
            expected[line_no] = tuple(typed(doc, n) for n in names) + ("price" in doc,)
    got = {r[0]: tuple(r[1:]) for r in rows_of(q.review_line_scan(spark, path))}
    assert got == expected


def test_hand_cases(spark):
    # Made-up dump lines covering every repair outcome.
    cases = [
        ('{"price": 12}', "number", 12.0), ('{"price": -3.5}', "number", -3.5),
        ('{"price": "5."}', "cleaned", 5.0), ('{"price": "$1,299.99"}', "cleaned", 1299.99),
        ('{"price": "1.2.3"}', "cleaned", 1.23), ('{"price": "$10 - $20"}', "cleaned", 1020.0),
        ('{"price": "$10.99 - $20.99"}', "cleaned", 10.992099), ('{"price": "-5"}', "cleaned", 5.0),
        ('{"price": "1,50"}', "cleaned", 150.0), ('{"price": "Rs. 500"}', "cleaned", 0.5),
        ('{"price": "n/a"}', "failed", None), ('{"price": ""}', "failed", None),
        ('{"price": "."}', "failed", None), ('{"price": ".."}', "failed", None),
        ('{"price": null}', "null", None), ('{"x": 1}', "absent", None), ('{"price": true}', "number", 1.0),
        ('{"price": false}', "number", 0.0), ("{'price': 1}", "invalid", None),
        ('{"price": 1} and more', "invalid", None), ("", "invalid", None), ("[1, 2]", "invalid", None),
        ('{"price": "\\u0663"}', "failed", None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "line_no long, line string")
    got = rows_of(prices.price_repair_status(df).orderBy("line_no"))
    assert [(s, p) for _, s, p in got] == [(c[1], c[2]) for c in cases]
    audit = rows_of(prices.price_cleaning_audit(df))[0]
    assert audit == (8, 10)
    records = {r.line_no: json.loads(r.record) for r in prices.repair_records(df).collect()}
    assert records[0] == {"price": 12.0}
    assert records[10] == {"price": "n/a"}
    assert records[14] == {"price": None}
    assert records[15] == {"x": 1}
    assert 18 not in records and 19 not in records


def test_nested_fields_pass_through(spark):
    # Made-up record with nested values and nulls.
    line = '{"price": "$5", "details": {"a": [1, {"b": null}], "c": "x"}, "n": null, "t": "caf\\u00e9"}'
    df = spark.createDataFrame([(1, line)], "line_no long, line string")
    rec = json.loads(prices.repair_records(df).collect()[0].record)
    assert rec == {"price": 5.0, "details": {"a": [1, {"b": None}], "c": "x"}, "n": None, "t": "café"}
