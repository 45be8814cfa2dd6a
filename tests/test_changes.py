"""Row-change operators on small made-up tables, including NULL cases."""

from pyspark.sql import functions as F

from pitlane.operators.changes import (
    delete_where,
    guarded_upsert,
    insert_missing,
    latest_per_key,
    merge_columns,
    update_where,
    upsert,
)

SCHEMA = "id INT, name STRING, v INT, fd STRING"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_replaces_matches_and_never_matches_null_keys(spark):
    t = spark.createDataFrame([(1, "a", 1, "d1"), (2, "b", 2, "d1"), (None, "n", 0, "d1")], SCHEMA)
    s = spark.createDataFrame([(2, "B", 20, "d2"), (3, "c", 3, "d2"), (None, "m", 9, "d2")], SCHEMA)
    out = upsert(t, s, ["id"])
    assert rows(out) == sorted(
        [(1, "a", 1, "d1"), (2, "B", 20, "d2"), (3, "c", 3, "d2"), (None, "n", 0, "d1"),
         (None, "m", 9, "d2")], key=str)


def test_guarded_upsert_ignores_older_rows_and_is_idempotent(spark):
    t = spark.createDataFrame([(1, "new", 5, "d3")], SCHEMA)
    s = spark.createDataFrame([(1, "old", 1, "d1"), (2, "x", 2, "d1")], SCHEMA)
    once = guarded_upsert(t, s, ["id"], "fd")
    assert rows(once) == [(1, "new", 5, "d3"), (2, "x", 2, "d1")]
    assert rows(guarded_upsert(once, s, ["id"], "fd")) == rows(once)


def test_latest_per_key_picks_greatest_order_and_is_deterministic(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, "d1"), (1, "b", 2, "d2"), (1, "c", 3, "d2"), (2, "z", 0, "d1")], SCHEMA)
    out = latest_per_key(df, ["id"], ["fd"])
    assert rows(out) == [(1, "c", 3, "d2"), (2, "z", 0, "d1")]


def test_latest_per_key_sends_each_value_once(spark):
    df = spark.createDataFrame([(1, "a", 1, "d1"), (1, "b", None, "d2"), (1, "c", 0, "d2"), (None, "z", 0, None)], SCHEMA)
    plans = []
    for gather in ([], ["id"]):
        out = latest_per_key(df, ["id"], ["fd"], gather)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        assert rows(out) == sorted([(1, "c", 0, "d2"), (None, "z", 0, None)], key=str)
    assert all("max_by" not in p and p.count("Exchange hashpartitioning") == 1 for p in plans)


def test_update_sees_old_row_and_skips_null_predicate(spark):
    df = spark.createDataFrame([(1, "a", 3, "x"), (2, "b", None, "x"), (3, "c", 12, "x")], SCHEMA)
    out = update_where(df, F.col("v") <= 10, {"v": F.lit(11) - F.col("v"), "name": F.col("v")})
    assert rows(out) == [(1, "3", 8, "x"), (2, "b", None, "x"), (3, "c", 12, "x")]


def test_delete_keeps_rows_with_unknown_predicate(spark):
    df = spark.createDataFrame([(1, "a", 3, "x"), (2, "b", None, "x"), (3, "c", 12, "x")], SCHEMA)
    assert rows(delete_where(df, F.col("v") > 10)) == [(1, "a", 3, "x"), (2, "b", None, "x")]


def test_insert_missing_restores_only_absent_keys(spark):
    cur = spark.createDataFrame([(2, "B", 2, "x")], SCHEMA)
    old = spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 2, "x")], SCHEMA)
    assert rows(insert_missing(cur, old, ["id"])) == [(1, "a", 1, "x"), (2, "B", 2, "x")]


def test_merge_assigns_columns_by_match_and_insert(spark):
    """Made-up stock counts: a NULL key, a key that pauses, and a value that changes back."""
    stock = spark.createDataFrame([], "item STRING, amount INT, first_seen INT, last_changed INT")
    deliveries = [
        [("bolt", 5), ("nut", 7), (None, 1)],
        [("bolt", 9), (None, 2)],
        [("bolt", 5), ("nut", 7), ("gear", 3)],
    ]
    for week, delivery in enumerate(deliveries):
        stock = merge_columns(
            stock, spark.createDataFrame(delivery, "item STRING, amount INT"), ["item"],
            {"amount": lambda t, s: s("amount"),
             "last_changed": lambda t, s, week=week: F.when(t("amount") != s("amount"), week).otherwise(t("last_changed"))},
            {"item": lambda s: s("item"), "amount": lambda s: s("amount"),
             "first_seen": lambda s, week=week: F.lit(week)},
        ).checkpoint()
    assert rows(stock) == sorted([
        ("bolt", 5, 0, 2), ("nut", 7, 0, None), ("gear", 3, 2, None), (None, 1, 0, None), (None, 2, 1, None),
    ], key=str)
