"""Several writers of one ledger: log numbers, claims, and compaction while others write."""

import os
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sluice.plans.shared_table_jobs import concurrent_claims
from sluice.sources.ledger_store import LedgerStore
from tests import brute
from tests.conftest import data_dir

LEDGER = ("uuid string, data_name string, date_info string, source_path string, status string, msg string, "
          "update_date timestamp")
NOW = "2024-05-01 00:00:00"


def loads(spark, ids, status="STAGING"):
    return spark.createDataFrame([(i, "character/list", "20240301", f"p/{i}", status, "", None) for i in ids], LEDGER)


def new_store(spark, ids):
    return LedgerStore(spark, tempfile.mkdtemp(prefix="sluice-test-run-"), base=loads(spark, ids))


def ids_of(rows):
    return sorted(r.uuid for r in rows.collect())


def test_loads_are_claimed_once_while_others_append_and_compact(spark):
    store = new_store(spark, [f"l{i}" for i in range(200)])

    def claim(name):
        return ids_of(store.claim(name, F.lit(NOW).cast("timestamp")))

    with ThreadPoolExecutor(6) as pool:
        claims = [pool.submit(claim, f"p{i}") for i in range(4)]
        others = [pool.submit(store.append, loads(spark, ["late"], "READY")), pool.submit(store.compact)]
        taken = Counter(i for run in claims for i in run.result())
        [run.result() for run in others]
    assert taken == Counter({f"l{i}": 1 for i in range(200)})
    assert Counter(r.status for r in store.current().collect()) == {"PROCESSING": 200, "READY": 1}
    assert claim("p5") == []


def test_of_two_claims_on_the_same_state_the_first_counts(spark, monkeypatch):
    store = new_store(spark, ["a", "b"])
    before = store.state()
    assert ids_of(store.claim("first", F.lit(NOW).cast("timestamp"), F.col("uuid") == "a")) == ["a"]
    monkeypatch.setattr(store, "state", lambda until=None: before if until is None else LedgerStore.state(store, until))
    assert ids_of(store.claim("second", F.lit(NOW).cast("timestamp"))) == ["b"]  # it read the ledger before the first claim
    monkeypatch.undo()
    assert {r.uuid: r.claimed_by for r in store.state().collect()} == {"a": "first", "b": "second"}


@pytest.mark.parametrize("compacted", [False, True])
def test_a_late_claim_does_not_touch_a_load_staged_anew(spark, monkeypatch, compacted):
    store = new_store(spark, ["a"])
    before = store.state()
    store.append(loads(spark, ["a"], "DONE"))
    store.append(loads(spark, ["a"]))
    if compacted:
        store.compact()
    monkeypatch.setattr(store, "state", lambda until=None: before if until is None else LedgerStore.state(store, until))
    assert ids_of(store.claim("late", F.lit(NOW).cast("timestamp"))) == []
    monkeypatch.undo()
    assert [(r.status, r.claimed_by) for r in store.state().collect()] == [("STAGING", None)]
    assert ids_of(store.claim("next", F.lit(NOW).cast("timestamp"))) == ["a"]


def test_rows_appended_during_a_compaction_stay(spark, monkeypatch):
    store = new_store(spark, ["a", "b"])
    write = store._write

    def append_first(rows, through=None):
        monkeypatch.setattr(store, "_write", write)
        store.append(loads(spark, ["b"], "DONE"))
        return write(rows, through)

    monkeypatch.setattr(store, "_write", append_first)
    store.compact()
    assert {r.uuid: r.status for r in store.current().collect()} == {"a": "STAGING", "b": "DONE"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_staged_load_goes_to_one_of_several_promotions(spark, tables):
    got = {r.uuid: (r.status, r.claims, r.claimed_by is not None)
           for r in concurrent_claims(spark, data_dir(tables)).collect()}
    assert got == {r["uuid"]: ("PROCESSING", 1, True) if r["status"] == "STAGING" else (r["status"], 0, False)
                   for r in brute.table(data_dir(tables), "load_ledger")}
