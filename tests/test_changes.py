"""New snapshots from logs of changes, on small tables made up for the test."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gavel.operators import changes as c
from gavel.sources import schemas
from gavel.sources.outputs import save_table

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)
LOG = schemas.ACTIVITY_TABLES["change_log"]


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def log(spark, *entries):
    """Entries are (minute, kind, values); their numbers count up from 1."""
    return table(spark, LOG, [dict(change_id=i, ts=at(m), kind=k, **v) for i, (m, k, v) in enumerate(entries, 1)])


def naive(time):
    return time and time.astimezone(timezone.utc).replace(tzinfo=None)


def test_users(spark):
    users = table(spark, schemas.USERS, [dict(id=1, email="a@x", full_name="A", address="old", is_verified=False, updated_at=at(-9)),
                                         dict(id=2, email="b@x", full_name="B", updated_at=at(-9))])
    changes = log(
        spark,
        (1, "REGISTER", dict(user_id=10, email="a@x", full_name="taken")), (3, "REGISTER", dict(user_id=11, email="A@x", full_name="second")),
        (2, "REGISTER", dict(user_id=12, email="A@x", full_name="first")), (1, "EDIT_USER", dict(user_id=12, full_name="too early")),
        (4, "EDIT_USER", dict(user_id=12, address="new")), (5, "EDIT_USER", dict(user_id=1, full_name="A2")),
        (4, "EDIT_USER", dict(user_id=1, full_name="A1", address="newer")), (6, "EDIT_USER", dict(user_id=2)), (7, "VERIFY", dict(user_id=1)),
        (8, "VERIFY", dict(user_id=99)), (8, "EDIT_USER", dict(user_id=10, full_name="nobody")), (9, "REGISTER", dict(user_id=2, email="new@x")))
    found = {r["id"]: r for r in c.changed_users(users, changes.unionByName(changes)).collect()}
    assert {i: (r["email"], r["full_name"], r["address"], r["is_verified"], naive(r["updated_at"].astimezone())) for i, r in found.items()} == {
        1: ("a@x", "A2", "newer", True, naive(at(7))), 2: ("b@x", "B", None, None, naive(at(-9))),
        12: ("A@x", "first", "new", False, naive(at(4)))}
    assert found[12]["role"] == "BIDDER" and found[12]["rating_count"] == 0


def test_categories_and_products(spark):
    categories = table(spark, schemas.CATEGORIES, [dict(id=1, name="root", updated_at=at(-9))])
    new = lambda i, name, parent=None: dict(category_id=i, category_name=name, parent_id=parent)
    changes = log(
        spark,
        (1, "NEW_CATEGORY", new(2, "child", 1)), (2, "NEW_CATEGORY", new(3, "grandchild", 2)), (3, "NEW_CATEGORY", new(4, "orphan", 77)),
        (4, "NEW_CATEGORY", new(5, "too early", 6)), (5, "NEW_CATEGORY", new(6, "late root")), (6, "NEW_CATEGORY", new(7, "of orphan", 4)),
        (7, "RENAME_CATEGORY", new(3, "renamed")), (1, "RENAME_CATEGORY", new(6, "before it was there")), (8, "RENAME_CATEGORY", new(88, "none")),
        (9, "CANCEL_PRODUCT", dict(product_id=5)), (9, "CANCEL_PRODUCT", dict(product_id=55)))
    assert {r["id"]: r["name"] for r in c.changed_categories(categories, changes).collect()} == {
        1: "root", 2: "child", 3: "renamed", 6: "late root"}
    products = table(spark, schemas.PRODUCTS, [dict(id=5, status="SOLD"), dict(id=6, status=None)])
    assert {r["id"]: r["status"] for r in c.cancelled_products(products, changes).collect()} == {5: "CANCELLED", 6: None}


def test_a_runs_table_stays_as_it_was_written(spark, tmp_path):
    rows = spark.range(5)
    assert save_table(rows, "numbers", "2026-12", str(tmp_path)).count() == 5
    assert save_table(rows.where("id > 2"), "numbers", "2026-12", str(tmp_path)).count() == 5
    assert save_table(rows.where("id > 2"), "numbers", "2027-01", str(tmp_path)).count() == 2
    assert sorted(p.name for p in (tmp_path / "numbers").iterdir()) == ["2026-12", "2027-01"]
    with pytest.raises(ValueError):
        save_table(rows, "numbers", None, str(tmp_path))
