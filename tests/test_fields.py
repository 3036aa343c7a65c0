"""Field types of API records against a plain walk through the parsed JSON."""

import json
from collections import defaultdict
from decimal import Decimal

from storeline.operators.fields import field_types
from storeline.plans import audit_reports

NAMES = {str: "string", int: "integer", Decimal: "decimal", bool: "boolean", dict: "object", list: "array",
         type(None): "null"}


def inside(value, path=""):
    parts = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else ()
    for key, part in parts:
        step = path + key if key == "[]" and isinstance(value, list) or not path else f"{path}.{key}"
        yield step, NAMES[type(part)]
        yield from inside(part, step)


def walked(records):
    """(resource, path, type): records, all records of the resource, first and last run."""
    runs, totals = defaultdict(list), defaultdict(int)
    for resource, run, record in records:
        totals[resource] += 1
        for found in set(inside(record)):
            runs[(resource, *found)].append(run)
    return {key: (len(found), totals[key[0]], min(found), max(found)) for key, found in runs.items()}


def by_field(df):
    rows = df.collect()
    found = {(r.resource, r.path, r.type): (r.records, r.resource_records, r.first_run, r.last_run) for r in rows}
    assert len(found) == len(rows)
    return found


def test_fields_of_recorded_pages(spark, small):
    records = []
    for table in ("customer_pages", "resource_pages"):
        for page in spark.read.parquet(f"{small}/{table}.parquet").where("status = 200").collect():
            try:
                found = json.loads(page.body, parse_float=Decimal).get(page.resource)
            except ValueError:
                continue
            records += [(page.resource, page.run_id, r) for r in found or []]
    want = walked(records)
    assert len(want) > 50 and by_field(audit_reports.api_schema_drift(spark, small)) == want


def test_fields_of_unusual_records(spark):
    # Made up for this test.
    texts = ['{"a": 1, "b": [[1, "x"], [], [null]], "c": {}}', '{"a": 1.0, "b": [{"k": true}, {"k": 2e3}, {"k": 1}]}', "7",
             '{"a": 12345678901234567890123, "c": {"d e": {"f": []}}}', '[{"z": "1"}]', "null", '{"b": "[1]"}']
    rows = spark.createDataFrame([("things", run, text) for run, text in enumerate(texts)],
                                 "resource string, run_id long, text string")
    got = by_field(field_types(rows.selectExpr("resource", "run_id", "parse_json(text) as rec")))
    assert got == walked([("things", run, json.loads(text, parse_float=Decimal)) for run, text in enumerate(texts)])
    assert field_types(rows.limit(0).selectExpr("resource", "run_id", "parse_json(text) as rec")).isEmpty()


def test_records_that_look_alike_keep_their_types(spark):
    # Made up for this test: texts that differ only in how numbers, keys and array elements are written.
    texts = ['{"a": 1}', '{"a": 1.0}', '{"a": 2}', '{"a": "1"}', '{"a": ""}', '{"a": []}', '{"a": [""]}', '{"a": ["x", 1]}',
             '{"a": ["x", 1.0]}', '{"a": [1, 1.0]}', '{"a": [1.0, 2.0]}', '{"a": [1, null]}', '{"a": [2.5, 1]}', '{"a": [2.5, 1.0]}',
             r'{"a\"b": 1}', '{"ab": 1}', r'{"a": "\\", "b": ",1,"}', r'{"a": "\\\",\"c\":2", "b": -1e-7}'] * 3
    rows = spark.createDataFrame([("things", run, text) for run, text in enumerate(texts)], "resource string, run_id long, text string")
    got = by_field(field_types(rows.selectExpr("resource", "run_id", "parse_json(text) as rec")))
    assert got == walked([("things", run, json.loads(text, parse_float=Decimal)) for run, text in enumerate(texts)])
