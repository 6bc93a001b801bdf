"""Sellers' figures worked out by hand, on orders made up for the test."""

from datetime import datetime, timedelta
from decimal import Decimal as D

from gavel.operators.orders import replay_orders, seller_scorecard
from gavel.sources.schemas import AUCTION_ORDERS, FEEDBACKS, ORDER_EVENTS

T0 = datetime(2026, 11, 1)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_counts_median_and_ratings(spark):
    def order(i, seller, paid="PAID", status="PENDING"):
        return dict(id=i, product_id=i, buyer_id=5, seller_id=seller, amount=D(10 * i), payment_status=paid, status=status,
                    payment_receipt_url="r", created_at=T0, updated_at=T0)

    def event(i, order, kind, hours, user=9, code="c"):
        return dict(event_id=i, ts=T0 + timedelta(hours=hours), order_id=order, kind=kind, user_id=user, tracking_code=code)

    orders = frame(spark, AUCTION_ORDERS, [order(1, 9), order(2, 9), order(3, 9, "UNPAID"), order(4, 9), order(6, 8, "FAILED")])
    events = frame(spark, ORDER_EVENTS, [
        event(1, 1, "SHIP", 1, code=" "), event(2, 1, "SHIP", 3), event(3, 1, "SHIP", 30), event(4, 1, "DELIVER", 40, 5),
        event(5, 2, "SHIP", 6), event(6, 3, "SHIP", 1, user=5), event(7, 4, "SHIP", 10.5), event(8, 77, "SHIP", 1)])
    ratings = [(1, 5, 9, 1), (1, 5, 9, -1), (2, 5, 9, None), (2, 9, 5, 1), (6, 4, 8, 1), (3, 5, 9, 1)]
    feedbacks = frame(spark, FEEDBACKS, [dict(id=i, product_id=p, from_user_id=a, to_user_id=b, score=s) for i, (p, a, b, s) in enumerate(ratings)])
    replay = replay_orders(orders, events, "made-up key")
    found = {r[0]: tuple(r)[1:] for r in seller_scorecard(orders, replay, events, feedbacks).collect()}
    assert found == {9: (4, 3, D(70), 3, 1, 6.0, 3, 2 / 3), 8: (1, 0, D(0), 0, 0, None, 0, None)}
    fewer = events.where("order_id <> 4")
    found = {r["seller_id"]: r for r in seller_scorecard(orders, replay_orders(orders, fewer, "made-up key"), fewer, feedbacks).collect()}
    assert found[9]["shipped"] == 2 and found[9]["median_ship_hours"] == 4.5
