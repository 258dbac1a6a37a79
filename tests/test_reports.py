"""Duplicate reports checked against a brute-force count in plain Python."""

from __future__ import annotations

import collections
import json

from builders import base_resources, bundle, hba1c, raw_frame, warehouse

from carepulse.plans import bundles
from carepulse.plans import quality


def _brute_force_duplicates(docs: dict[str, str]) -> dict:
    seen = collections.defaultdict(list)
    for raw_id, doc in docs.items():
        for entry in json.loads(doc).get("entry", []):
            res = entry.get("resource", {})
            if res.get("resourceType") is not None and res.get("id") is not None:
                seen[(res["resourceType"], res["id"])].append((raw_id, json.dumps(res, sort_keys=True)))
    out = {}
    for key, rows in seen.items():
        if len(rows) > 1:
            versions = len({v for _, v in rows})
            out[key] = (len(rows), len({r for r, _ in rows}), versions, versions == 1)
    return out


def test_duplicate_resources_match_brute_force(spark):
    same = hba1c("o1", value=7.0)
    reordered = dict(reversed(list(same.items())))
    docs = {
        "b1": bundle(same, same, hba1c("o2", value=5.0), hba1c("o3")),
        "b2": bundle(reordered, hba1c("o2", value=6.0)),
    }
    raw = raw_frame(spark, [(k, v, "L1", f"{k}.json", None) for k, v in docs.items()])
    entries = bundles.explode_entries(raw)
    got = {
        (r["resource_type"], r["resource_id"]): (r["occurrences"], r["bundle_count"], r["version_count"], r["all_identical"])
        for r in bundles.duplicate_resources(entries).collect()
    }
    assert got == _brute_force_duplicates(docs)
    assert got[("Observation", "o1")] == (3, 2, 1, True)
    assert got[("Observation", "o2")] == (2, 2, 2, False)


def test_duplicate_keys_in_staging(spark, scratch):
    res = base_resources() + [hba1c("o1"), hba1c("o5", value=5.0), hba1c("o5", value=6.0)]
    wh = warehouse(spark, scratch, res)
    models = {n: getattr(wh, n) for n in quality.STAGING_KEYS}
    got = {(r["model"], r["key_value"]): (r["occurrences"], r["identical_rows"])
           for r in quality.duplicate_key_report(models).collect()}
    assert got == {("stg_observation", "o1"): (2, True), ("stg_observation", "o5"): (2, False)}
