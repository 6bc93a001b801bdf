"""Jobs on visitor activity, on small tables made up for the test with known results."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from gavel.functions.payment import canonical_pairs, join_pairs, param_value, parse_query
from gavel.operators import activity as a

T0 = datetime(2026, 11, 1)
CHANGES = "change_id long, ts timestamp, kind string, user_id long, product_id long, question_id long, text string"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def products(spark):
    rows = [(1, 10, 100, "SOLD", 20, 5, "old"), (2, 10, None, "ACTIVE", None, None, None), (3, 11, 100, "SOLD", 21, 0, "x"), (4, None, None, "SOLD", 20, 1, "")]
    rows = spark.createDataFrame(rows, "id long, seller_id long, category_id long, status string, winner_id long, view_count long, description string")
    return rows.withColumn("end_time", F.lit(at(-60)))


def test_toggles_flip_membership(spark):
    lists = spark.createDataFrame([(20, 1, at(-9)), (20, 2, None), (21, 1, at(-5))], "user_id long, product_id long, created_at timestamp")
    clicks = [(1, at(1), "WATCH", 20, 1), (2, at(2), "WATCH", 21, 3), (2, at(2), "WATCH", 21, 3), (3, at(3), "WATCH", 21, 1),
              (4, at(4), "WATCH", 21, 1), (5, at(5), "WATCH", 99, 1), (6, at(6), "WATCH", 20, 99), (7, at(7), "VIEW", None, 1)]
    clicks = spark.createDataFrame(clicks, "click_id long, ts timestamp, kind string, user_id long, product_id long")
    users = spark.createDataFrame([(20,), (21,)], "id long")
    found = {(r["user_id"], r["product_id"]): r["created_at"] for r in a.toggle_watchlists(lists, clicks, products(spark), users).collect()}
    assert found == {(20, 2): None, (21, 3): at(2), (21, 1): at(4)}
    views = {r["product_id"]: (r["new_views"], r["view_count"]) for r in a.view_counts(products(spark), clicks).collect()}
    assert views == {1: (1, 6), 2: (0, 0), 3: (0, 0), 4: (0, 1)}


def test_questions_texts_and_cancels(spark):
    changes = spark.createDataFrame([
        (1, at(1), "ASK", 20, 1, 50, "new?"), (2, at(0), "ANSWER", 10, None, 50, "early"), (3, at(2), "ANSWER", 10, None, 50, "yes"),
        (4, at(3), "ANSWER", 10, None, 50, "no"), (5, at(4), "ANSWER", 11, None, 50, "not the seller"), (6, at(5), "ASK", 20, 99, 51, "unknown"),
        (7, at(6), "ANSWER", 10, None, 7, " "), (8, at(9), "ADD_TEXT", 10, 1, None, "second $1"), (9, at(8), "ADD_TEXT", 10, 1, None, "first"),
        (10, at(8), "ADD_TEXT", 11, 1, None, "no"), (11, at(1), "CANCEL_SALE", 10, 1, None, None), (12, at(2), "CANCEL_SALE", 10, 1, None, None),
        (13, at(2), "CANCEL_SALE", 10, 2, None, None), (14, at(2), "CANCEL_SALE", 11, 3, None, None)], CHANGES)
    questions = spark.createDataFrame([(7, 1, 20, "q", "stays", at(-9), at(-8))],
                                      "id long, product_id long, user_id long, question string, answer string, created_at timestamp, answered_at timestamp")
    found = {r["id"]: (r["answer"], r["answered_at"]) for r in a.apply_questions(questions, changes, products(spark)).collect()}
    assert found == {7: ("stays", at(-8)), 50: ("no", at(3))}
    texts = {r["product_id"]: (r["additions"], r["description"]) for r in a.append_descriptions(products(spark), changes).collect()}
    assert texts[1] == (2, "old\n\n2026-11-01 00:08\nfirst\n\n2026-11-01 00:09\nsecond $1") and texts[2] == (0, None)
    orders = spark.createDataFrame([(3, "PAID"), (1, "UNPAID")], "product_id long, payment_status string")
    assert [(r["product_id"], r["winner_id"], r["cancelled_at"]) for r in a.cancel_transactions(changes, products(spark), orders).collect()] == [(1, 20, at(1))]


def test_overdue_auctions_can_be_cancelled(spark):
    rows = [(1, 10, "ACTIVE", 20, at(5)), (2, 10, "EXPIRED", 20, at(5)), (3, 10, "ACTIVE", None, at(5)), (4, 10, "SOLD", None, at(5)),
            (5, 10, "CANCELLED", 20, at(5)), (6, 10, "SOLD", 20, at(5))]
    auctions = spark.createDataFrame(rows, "id long, seller_id long, status string, winner_id long, end_time timestamp")
    asked = [(i * 10 + m, at(m), "CANCEL_SALE", 10, i, None, None) for i in range(1, 7) for m in (4, 5, 6, 7)]
    orders = spark.createDataFrame([], "product_id long, payment_status string")
    found = a.cancel_transactions(spark.createDataFrame(asked, CHANGES), auctions, orders).collect()
    assert sorted((r["product_id"], r["cancelled_at"]) for r in found) == [(1, at(6)), (2, at(6)), (6, at(4))]


def test_watched_cards_fall_back_to_the_products_thumbnail(spark):
    own = spark.createDataFrame([(1, "own1", at(1)), (2, "own2", None), (3, None, at(2))], "id long, thumbnail string, created_at timestamp")
    cards = spark.createDataFrame([(1, "primary"), (2, None), (3, None)], "product_id long, thumbnail string")
    lists = spark.createDataFrame([(7, i, at(0)) for i in (1, 2, 3)], "user_id long, product_id long, created_at timestamp")
    found = a.watchlist_cards(lists, cards, own).orderBy("position").collect()
    assert [(r["product_id"], r["thumbnail"]) for r in found] == [(2, "own2"), (3, None), (1, "primary")]


def test_funnel_and_ties(spark):
    bids = spark.createDataFrame([(1, 20), (1, 20), (1, None), (3, 20), (3, 21), (2, None), (99, 20), (4, 20)], "product_id long, bidder_id long")
    clicks = spark.createDataFrame([(1, "VIEW", 1), (1, "VIEW", 1), (2, "VIEW", 3), (3, "WATCH", 1), (4, "VIEW", 99)], "click_id long, kind string, product_id long")
    lists = spark.createDataFrame([(20, 1), (20, 3), (21, 2)], "user_id long, product_id long")
    orders = spark.createDataFrame([(3, "PAID"), (1, "UNPAID")], "product_id long, payment_status string")
    found = {r[0]: tuple(r)[1:] for r in a.listing_funnel(products(spark), clicks, lists, bids, orders).collect()}
    assert found == {100: (2, 2, 1, 2, 2, 2, 1), None: (2, 0, 1, 2, 1, 1, 0)}
    ties = {(r[0], r[1]): tuple(r)[2:] for r in a.seller_bidder_ties(products(spark), bids).collect()}
    assert ties == {(10, 20): (2, 1, 1, 1, 1.0), (11, 20): (1, 1, 0, 1, 1.0), (11, 21): (1, 1, 1, 1, 1.0)}


def test_queries_with_odd_parts(spark):
    cases = {"b=%ZZ&a=1": "a=1&b=%25ZZ", "k=2&k=1&a": "a=&k=2&k=1", "": "", "vnp_SecureHash=x": ""}
    rows = spark.createDataFrame([(k,) for k in cases], "q string")
    pairs = parse_query(F.col("q"))
    found = rows.select("q", join_pairs(canonical_pairs(pairs)).alias("s"), param_value(pairs, "absent").alias("v")).collect()
    assert {r["q"]: r["s"] for r in found} == cases and all(r["v"] is None for r in found)
