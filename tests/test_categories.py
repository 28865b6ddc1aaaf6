"""Category upload jobs agree with a brute-force reading of every body in Python."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from tests.helpers import normalize
from vidlake.plans import categories as C

FIELDS = [("kind",), ("etag",), ("id",), ("snippet", "channelId"), ("snippet", "title"), ("snippet", "assignable")]
MISSING = object()


def _get(item, path):
    cur = item
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return MISSING
        cur = cur[p]
    return cur


def _text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _flag(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def brute(docs: pd.DataFrame):
    rows, report = [], []
    for r in docs.itertuples():
        if not r.object_key.endswith(".json"):
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            report.append((r.upload_id, r.object_key, "empty", None, "invalid_json"))
            continue
        if not (isinstance(doc, dict) and isinstance(doc.get("items"), list)):
            report.append((r.upload_id, r.object_key, "empty", None, "bad_envelope"))
            continue
        items = doc["items"]
        if not items:
            report.append((r.upload_id, r.object_key, "empty", None, "no_items"))
            continue
        if not any(_get(i, p) is not MISSING for i in items for p in FIELDS):
            report.append((r.upload_id, r.object_key, "empty", None, "no_known_fields"))
            continue
        report.append((r.upload_id, r.object_key, "written", len(items), None))
        for pos, i in enumerate(items):
            vals = [_get(i, p) for p in FIELDS]
            rows.append((r.upload_id, r.object_key, pos, r.landed_at, *[_text(v) for v in vals[:5]], _flag(vals[5])))
    return rows, report


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    docs = pd.read_parquet(os.path.join(folder, "category_docs.parquet"))
    return folder, brute(docs)


def test_report(spark, case):
    folder, (_, report) = case
    got = normalize([tuple(r) for r in C.category_ingest_report(spark, folder).collect()])
    assert got == normalize(report)


def test_cleanse_rows_and_report_law(spark, case):
    folder, (rows, report) = case
    got = normalize([tuple(r) for r in C.cleanse_categories(spark, folder).collect()])
    want = normalize([(r[0], r[1], *r[4:]) for r in rows])
    assert got == want
    assert sum(r[3] or 0 for r in report) == len(got)


def test_overwrite_keeps_only_the_batch(spark, case):
    folder, (rows, _) = case
    got = normalize([tuple(r) for r in C.overwrite_categories(spark, folder).collect()])
    assert got == normalize([(r[0], r[1], *r[4:]) for r in rows])


def _country(key):
    m = re.search(r"[A-Za-z]{2}", key.rsplit("/", 1)[-1])
    return m.group(0).upper() if m else None


def _int_id(v):
    if v is None:
        return None
    t = v.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and abs(int(t)) < 2**63 else None


def _candidates(rows):
    per = {}
    for (uid, key, pos, landed, kind, etag, id_, ch, title, assign) in rows:
        c, k = _country(key), _int_id(id_)
        if c is None or k is None:
            continue
        per[(c, k, uid)] = (landed, uid, pos, (kind, etag, id_, ch, title, assign)) if (
            (c, k, uid) not in per or per[(c, k, uid)][2] < pos) else per[(c, k, uid)]
    return per


def test_upsert_categories(spark, case):
    folder, (rows, _) = case
    best = {}
    for (c, k, uid), (landed, uid2, pos, vals) in _candidates(rows).items():
        if (c, k) not in best or (landed, uid) > (best[(c, k)][0], best[(c, k)][1]):
            best[(c, k)] = (landed, uid, vals)
    want = [(c, k, *vals, uid, landed) for (c, k), (landed, uid, vals) in best.items()]
    got = [tuple(r) for r in C.upsert_categories(spark, folder).collect()]
    assert normalize(got) == normalize(want)


def test_category_history(spark, case):
    folder, (rows, _) = case
    groups = {}
    for (c, k, uid), (landed, _, _, vals) in _candidates(rows).items():
        groups.setdefault((c, k), []).append((landed, uid, vals[4], vals[5]))
    want = []
    for (c, k), seq in groups.items():
        seq.sort(key=lambda x: (x[0], x[1]))
        versions = []
        for landed, uid, title, assign in seq:
            if not versions or (title, assign) != (versions[-1][1], versions[-1][2]):
                versions.append((landed, title, assign))
        for i, (landed, title, assign) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((c, k, landed, title, assign, nxt, nxt is None))
    got = [tuple(r) for r in C.category_history(spark, folder).collect()]
    assert normalize(got) == normalize(want)


# Bodies below are made up for the test: small documents covering each validation outcome.
EDGE_BODIES = [
    ('{"items": [{"kind": "k", "etag": "e", "id": "1", "snippet": {"channelId": "c", "title": "T", "assignable": true}},'
     ' {"id": "2"}]}', "written", 2),
    ('{"items": [', "empty", None),
    ("", "empty", None),
    ('[{"items": [{"id": "9"}]}]', "empty", None),
    ('{"a": 1}', "empty", None),
    ('{"items": {"a": 1}}', "empty", None),
    ('{"items": []}', "empty", None),
    ('{"items": [{"z": 1}]}', "empty", None),
    ('{"items": [{"id": "5", "z": 1}]}', "written", 1),
    ('{"items": [{"id": "5"}, {"z": 1}]}', "written", 2),
    ('{"items": [{"id": null}]}', "written", 1),
    ('{"items": [{"id": 2, "id": 3, "snippet": {"assignable": "TRUE"}}]}', "written", 1),
]


def test_edge_documents(spark):
    rows = [(i, f"media/ref/CA_category_id_{i}.json", dt.datetime(2018, 1, 1 + i), b) for i, (b, _, _) in enumerate(EDGE_BODIES)]
    docs = spark.createDataFrame(rows, "upload_id long, object_key string, landed_at timestamp, body string")
    report = {r.upload_id: (r.status, r.rows, r.reason) for r in C.ingest_report(docs).collect()}
    assert [report[i][:2] for i in range(len(EDGE_BODIES))] == [(s, n) for _, s, n in EDGE_BODIES]
    assert [report[i][2] for i in (1, 2, 3, 4, 5, 6, 7)] == [
        "invalid_json", "invalid_json", "bad_envelope", "bad_envelope", "bad_envelope", "no_items", "no_known_fields"]
    out = {(r.upload_id, r.id): r for r in C.category_rows(docs).collect()}
    assert out[(11, "3")].snippet_assignable is True
    assert (10, None) in out
    assert out[(0, "1")].snippet_title == "T"


def test_resolve_choice_ids_types(spark):
    # Made-up upload whose item ids have mixed JSON types.
    body = '{"items": [{"id": 1}, {"id": "one"}, {"id": "2"}, {"id": null}, {"id": 1.5}, 7, {"x": 1}]}'
    docs = spark.createDataFrame([(1, "a/CA.json", dt.datetime(2018, 1, 1), body)], "upload_id long, object_key string, landed_at timestamp, body string")
    from vidlake.operators.nested import resolve_choice
    from vidlake.sources.documents import validate_uploads
    from pyspark.sql import functions as F

    items = validate_uploads(docs).select("upload_id", F.posexplode("items").alias("pos", "item"))
    ids = items.select("pos", F.try_variant_get("item", "$.id", "variant").alias("id")).where("id is not null")
    got = sorted(tuple(r) for r in resolve_choice(ids, "id", ["long", "string"]).collect())
    assert got == [(0, 1, None), (1, None, "one"), (2, None, "2"), (3, None, None), (4, None, None)]


def test_text_after_a_document_is_not_json(spark):
    # Made-up bodies; only the first is one whole document.
    good = '{"items": [{"id": "1"}]}'
    bodies = [good, good + " xx", good + good, good + "," + good, "[1],[2", good + "]"]
    docs = spark.createDataFrame([(i, f"k/US_{i}.json", b) for i, b in enumerate(bodies)], "upload_id long, object_key string, body string")
    report = {r.upload_id: r.reason for r in C.ingest_report(docs).collect()}
    assert report == {0: None, **dict.fromkeys(range(1, 6), "invalid_json")}


def test_title_drift(spark, case):
    folder = case[0]
    candidates = C.category_candidates(spark.read.parquet(folder + "/category_docs.parquet")).toPandas()
    want = set()
    for category, rows in candidates.groupby("category_id"):
        titles = [t if isinstance(t, str) else None for t in rows.snippet_title]
        known = [t for t in titles if t is not None]
        if known:
            common = min(known, key=lambda t: (-titles.count(t), t))
            want |= {(category, u, t, titles.count(t), common, titles.count(common)) for u, t in zip(rows.upload_id, titles) if t != common}
    got = C.category_title_drift(spark, folder).collect()
    assert {(r.category_id, r.upload_id, r.title, r.title_uploads, r.common_title, r.common_uploads) for r in got} == want and len(got) == len(want)
