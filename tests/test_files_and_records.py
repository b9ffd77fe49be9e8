"""Demo ingest and exports, packed records and catalog jobs, against brute-force versions."""

import datetime as dt
import json
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtables.functions import binary
from streamtables.plans import catalog, demo, demo_sql, people, records
from tests.oracle import assert_same, duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_demo_ingest_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(demo.demo_json_ingest(spark, base), base, demo_sql.DEMO_JSON_INGEST_SQL)
    assert_same(demo.positional_rename_demo(spark, base), base, demo_sql.POSITIONAL_RENAME_DEMO_SQL)


def _good(base):
    cols, rows = duckdb_rows(base, demo_sql.GOOD_DEMO_ROWS_SQL)
    return [dict(zip(cols, r)) for r in rows]


def _delimited(value, sep):
    if value is None:
        return ""
    text = str(value)
    special = [sep, '"', "\n", "\r"]
    if any(c in text for c in special) or text[:1] in (" ", "\t") or text[-1:] in (" ", "\t"):
        return '"' + text.replace('"', '""') + '"'
    return text


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("sep,fn", [(",", "demo_export_csv"), ("\t", "demo_export_tsv")])
def test_delimited_exports(spark, data_root, tmp_path, scale, sep, fn):
    base = f"{data_root}/{scale}"
    expected = Counter(sep.join(_delimited(r[c], sep) for c in demo.DELIMITED_FIELDS) for r in _good(base))
    got = Counter(r[0] for r in getattr(demo, fn)(spark, base, out=str(tmp_path / fn)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_json_export(spark, data_root, tmp_path, scale):
    base = f"{data_root}/{scale}"
    expected = Counter(json.dumps({k: r[k] for k in demo.DEMO_FIELDS if r[k] is not None}, sort_keys=True)
                       for r in _good(base))
    lines = demo.demo_export_json(spark, base, out=str(tmp_path / "json")).collect()
    assert Counter(json.dumps(json.loads(r[0]), sort_keys=True) for r in lines) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hop_counts_laws_and_samples(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    good = _good(base)
    secs = sorted(r["createTime"] // 1000 for r in good)
    out = {int(r[0].replace(tzinfo=dt.timezone.utc).timestamp()): r[1]
           for r in demo.demo_hop_counts(spark, base).collect()}
    assert sum(out.values()) == 43_200 * len(secs)
    covered = set()
    for s in secs:
        first = (s - 86_400) // 2 * 2 + 2
        covered.update(range(first, s // 2 * 2 + 1, 2))
    assert set(out) == covered
    import bisect
    for start in random.Random(1).sample(sorted(out), min(300, len(out))):
        n = bisect.bisect_left(secs, start + 86_400) - bisect.bisect_left(secs, start)
        assert out[start] == n


def _pack(f1, f2, f3):
    text = (f1 or "").encode("utf-8")
    return struct.pack(">i", len(text)) + text + struct.pack(">i", f2 or 0) + struct.pack(">q", f3 or 0)


def test_pack_fixed_examples(spark):
    # Values from the record layout's documented examples, plus integer extremes.
    rows = [("a", 1, 2), ("张三", -2, -3), ("", 0, 0), (None, None, 5),
            ("x", 2**31 - 1, 2**63 - 1), ("y", -(2**31), -(2**63))]
    df = spark.createDataFrame(rows, "f1 string, f2 int, f3 long")
    got = [bytes(r[0]) for r in df.select(binary.pack_record(F.col("f1"), F.col("f2"), F.col("f3"))).collect()]
    assert got == [_pack(*r) for r in rows]
    assert got[1].hex().upper() == "00000006E5BCA0E4B889FFFFFFFEFFFFFFFFFFFFFFFD"


@pytest.mark.parametrize("scale", SCALES)
def test_pack_person_records(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, rows = duckdb_rows(base, "SELECT DISTINCT arrival_no, name, age FROM person_events")
    expected = {no: _pack(name, age, no) for no, name, age in rows}
    packed = people.pack_person_records(spark, base)
    assert {r[0]: bytes(r[1]) for r in packed.collect()} == expected
    back = records.unpack_records(packed, "packed").collect()
    for r in back:
        assert r["reason"] is None and r["f3"] == r["arrival_no"]


def _unpack(p):
    if p is None or len(p) == 0:
        return None, None, None, "empty"
    if len(p) < 4:
        return None, None, None, "truncated"
    n = struct.unpack(">i", p[:4])[0]
    if n < 0:
        return None, None, None, "negative_length"
    if len(p) < 4 + n + 12:
        return None, None, None, "truncated"
    try:
        text = p[4:4 + n].decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None, "bad_text"
    return text, struct.unpack(">i", p[4 + n:8 + n])[0], struct.unpack(">q", p[8 + n:16 + n])[0], None


@pytest.mark.parametrize("scale", SCALES)
def test_unpack_blobs(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, rows = duckdb_rows(base, "SELECT blob_id, payload FROM packed_blobs")
    expected = {bid: _unpack(bytes(p) if p is not None else None) for bid, p in rows}
    got = {r[0]: tuple(r[1:]) for r in records.unpack_blobs(spark, base).collect()}
    assert got == expected


def _ts_text(ts):
    ms = ts.microsecond // 1000
    frac = f"{ms:03d}".rstrip("0") or "0"
    return ts.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


@pytest.mark.parametrize("scale", SCALES)
def test_person_json_lines(spark, data_root, tmp_path, scale):
    base = f"{data_root}/{scale}"
    _, rows = duckdb_rows(base, "SELECT DISTINCT arrival_no, id, name, age, salary, createTime FROM person_events")
    got = {r[0]: r[1] for r in people.person_json_lines(spark, base, out=str(tmp_path / "p")).collect()}
    assert set(got) == {r[0] for r in rows}
    for no, pid, name, age, salary, created in rows:
        created = created.astimezone(dt.timezone.utc).replace(tzinfo=None)
        doc = json.loads(got[no])
        expected = {"id": pid, "name": name, "age": age, "salary": float(salary) if salary is not None else None,
                    "createTime": _ts_text(created)}
        assert list(doc) == [k for k, v in expected.items() if v is not None]
        assert doc == {k: v for k, v in expected.items() if v is not None}
        if salary is not None:
            assert f'"salary":{salary:.2f}' in got[no]
        assert f'"createTime":"{_ts_text(created)}"' in got[no]


def test_catalog_jobs(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same(catalog.catalog_user_scan(spark, base), base, "SELECT * FROM shop_users")
    listed = sorted(tuple(r) for r in catalog.catalog_table_list(spark, base).collect())
    assert listed == sorted(("shop", t) for t in catalog.SHOP_TABLES)
