"""Tests for Store write modes, transaction isolation and rollback."""

import pytest

from tallyline import Store
from tallyline.sinks import store as store_module
from tallyline.sinks.table import Table
from tests.support.compare import rows
from tests.support.ledgers import make_df

SCHEMA = "name string, revision int, note string"
NOTES_TABLE = Table("notes", f"{SCHEMA} NOT NULL", key=("name",), version=("revision",))
OTHER_TABLE = Table("other", SCHEMA, key=("name",))


@pytest.fixture
def notes(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(store, notes):
    store.upsert(NOTES_TABLE, notes(("a", 2, "old"), ("b", 1, "old"), ("c", 1, "old")))
    store.upsert(NOTES_TABLE, notes(("a", 1, "new"), ("b", 1, "new"), ("d", 1, "new")))
    assert rows(store.read(NOTES_TABLE), "name", "note") == [
        ("a", "old"),
        ("b", "new"),
        ("c", "old"),
        ("d", "new"),
    ]
    keys_df = notes(("b",), ("b",), ("z",)).select("name")
    assert rows(store.read(NOTES_TABLE, keys_df)) == [("b", 1, "new")]


def test_insert_if_absent_preserves_existing_rows(store, notes):
    store.insert_if_absent(OTHER_TABLE, notes(("a", 1, None)))
    inserted_df = store.insert_if_absent(
        OTHER_TABLE, notes(("a", 2, "new"), ("b", 2, "new"))
    )
    assert rows(inserted_df) == [("b", 2, "new")]
    assert rows(store.read(OTHER_TABLE)) == [("a", 1, None), ("b", 2, "new")]


def test_seed_writes_only_when_table_is_empty(store, notes):
    store.replace(NOTES_TABLE, notes())
    store.seed(NOTES_TABLE, notes(("a", 1, "first")))
    assert rows(store.seed(NOTES_TABLE, notes(("b", 1, "second")))) == [
        ("a", 1, "first")
    ]


def test_replace_overwrites_table_without_affecting_existing_readers(store, notes):
    store.append(NOTES_TABLE, notes(("a", 1, "old")))
    snapshot_df = store.read(NOTES_TABLE)
    store.replace(NOTES_TABLE, notes(("b", 1, "new")))
    assert rows(store.read(NOTES_TABLE)) == [("b", 1, "new")]
    assert rows(snapshot_df) == [("a", 1, "old")]


def test_transaction_commits_writes_atomically(spark, store, notes):
    reader = Store(spark, store.root)
    with store.transaction():
        store.append(NOTES_TABLE, notes(("a", 1, "x")))
        store.cursor["position"] = 7
        assert (
            store.exists(NOTES_TABLE)
            and not reader.exists(NOTES_TABLE)
            and not reader.cursor
        )
    assert reader.exists(NOTES_TABLE) and reader.cursor == {"position": 7}


@pytest.mark.parametrize(
    ("offered", "complaint"),
    [
        ([("b", 1, "x"), ("b", 2, "y")], "the key is repeated"),
        ([("b", 1, None)], "a required value is null"),
        ([(None, 1, "x")], "a required value is null"),
    ],
)
def test_constraint_violation_rolls_back_transaction(store, notes, offered, complaint):
    store.append(NOTES_TABLE, notes(("a", 1, "kept")))
    with pytest.raises(Exception, match=complaint), store.transaction():
        store.append(OTHER_TABLE, notes(("a", 1, "lost")))
        store.upsert(NOTES_TABLE, notes(*offered))
    assert rows(store.read(NOTES_TABLE)) == [("a", 1, "kept")]
    assert rows(store.read(OTHER_TABLE)) == []


def test_commit_fails_after_concurrent_write(spark, store, notes):
    with pytest.raises(FileExistsError), store.transaction():
        store.cursor["position"] = 1
        Store(spark, store.root).append(NOTES_TABLE, notes(("a", 1, "sooner")))
    assert rows(store.read(NOTES_TABLE)) == [("a", 1, "sooner")]


def test_repeated_writes_trigger_compaction(store, notes, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for revision in range(4):
        store.upsert(OTHER_TABLE, notes(("same", revision), (str(revision), revision)))
    assert len(store.folders(OTHER_TABLE)) == 2
    expected = {"0": 0, "1": 1, "2": 2, "3": 3, "same": 3}
    assert dict(rows(store.read(OTHER_TABLE), "name", "revision")) == expected
