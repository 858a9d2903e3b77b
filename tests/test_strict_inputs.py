"""Label request payloads and extra_info are read only where they are strictly JSON."""

import datetime as dt

from niaga.functions.text import cod_check_label, cod_check_raw
from niaga.sources.label_requests import decode_label_requests


def test_payloads(spark):
    # Made-up payloads, some deliberately malformed.
    good = ['[{"salesorder_id": 1}]', '\n\t[{"salesorder_id": "2"}, {}]', "[]"]
    bad = ["[{'salesorder_id': 1}]", '[{"salesorder_id": 1}] x', '[null, {"salesorder_id": 1}]', '{"salesorder_id": 1}', "[1]", '[{"a": 1}', None]
    now = dt.datetime(2025, 1, 1)
    rows = [(i, now, "u", p) for i, p in enumerate(good + bad)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, requested_by string, payload string")
    records, quarantine = decode_label_requests(requests)
    assert sorted((r.request_id, r.salesorder_id) for r in records.collect() if r.salesorder_id) == [(0, 1), (1, 2)]
    assert {r.request_id for r in quarantine.collect()} == set(range(len(good), len(good + bad)))


def test_repeated_keys_and_ids_written_as_numbers(spark):
    # Made-up payload: only numbers, and strings of digits alone, are order ids.
    payload = (
        '[{"salesorder_id": 1, "city_code": "A", "city_code": "B"}, {"salesorder_id": -5}, {"salesorder_id": 7.0},'
        ' {"salesorder_id": 1e2}, {"salesorder_id": "-5"}, {"salesorder_id": "7.0"}, {"salesorder_id": 7.5}, {"salesorder_id": 9007199254740993}]'
    )
    requests = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "u", payload)], "request_id long, requested_at timestamp, requested_by string, payload string"
    )
    records = decode_label_requests(requests)[0].orderBy("record_no").collect()
    assert [r.salesorder_id for r in records] == [1, -5, 7, 100, None, None, None, 9007199254740993]
    assert records[0].city_code == "B"


def test_extra_info(spark):
    texts = ['{"cod_mutual_check": false, "cod_mutual_check": true}', '{"cod_mutual_check": true}', "{'cod_mutual_check': true}", '{"cod_mutual_check": true} x', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(cod_check_label(cod_check_raw(df.t))).collect()] == ["Yes", "Yes", "No", "No", "No"]
