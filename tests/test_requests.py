"""Requests to become a seller and tries of one-time codes, on rows made up for the test."""

from datetime import datetime, timedelta, timezone

from gavel.operators.activity import upgrade_workflow
from gavel.operators.eventlog import match_expiring_codes

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)
LONG = "a good enough reason"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_one_open_request_at_a_time(spark):
    stored = [(1, 10, LONG, "PENDING", at(-9)), (2, 11, LONG, "REJECTED", at(-9)), (3, None, LONG, "PENDING", at(-9))]
    requests = spark.createDataFrame(stored, "id long, user_id long, reason string, status string, created_at timestamp")
    ask, decide = "ASK_UPGRADE", "DECIDE_UPGRADE"
    log = [(1, at(1), ask, 4, 10, LONG, None), (2, at(2), decide, 1, None, None, False), (3, at(3), ask, 5, 10, LONG, None),
           (4, at(4), decide, 5, None, None, True), (5, at(5), decide, 5, None, None, False), (6, at(6), ask, 6, 11, "short", None),
           (7, at(7), ask, 7, 11, LONG, None), (8, at(8), ask, 8, 99, LONG, None), (9, at(9), decide, 4, None, None, True),
           (10, at(9), decide, 3, None, None, True), (11, at(0), decide, 7, None, None, True), (12, at(9), ask, 9, None, None, None)]
    changes = spark.createDataFrame(log, "change_id long, ts timestamp, kind string, upgrade_id long, user_id long, text string, approved boolean")
    users = spark.createDataFrame([(10,), (11,)], "id long")
    found = {r["request_id"]: (r["status"], r["makes_seller"]) for r in upgrade_workflow(requests, changes, users).collect()}
    assert found == {1: ("REJECTED", False), 2: ("REJECTED", False), 3: ("PENDING", False), 4: ("REFUSED", False), 5: ("REJECTED", True),
                     6: ("REFUSED", False), 7: ("PENDING", False), 8: ("REFUSED", False), 9: ("REFUSED", False)}


def test_codes_expire_and_are_used_once(spark):
    mails = [("m1", at(0), "VERIFY_EMAIL", "a", "012345"), ("m1", at(0), "VERIFY_EMAIL", "a", "012345"), ("m2", at(20), "RESET_PASSWORD", "a", "7"),
             ("m3", at(22), "RESET_PASSWORD", "a", "8"), ("m4", at(0), "VERIFY_EMAIL", "b", "1")]
    mail = spark.createDataFrame([(m, t, k, [("email", e), ("otp", c)]) for m, t, k, e, c in mails],
                                 "msg_id string, ts timestamp, type string, fields array<struct<key: string, value: string>>")
    tries = [(1, at(0), "VERIFY_CODE", "a", "12345", "MISMATCH"), (2, at(1), "VERIFY_CODE", "a", "012345", "OK"),
             (3, at(2), "VERIFY_CODE", "a", "012345", "MISSING"), (4, at(1), "CHECK_CODE", "a", "012345", "MISSING"),
             (5, at(23), "CHECK_CODE", "a", "7", "MISMATCH"), (6, at(24), "CHECK_CODE", "a", "8", "OK"), (7, at(25), "RESET_CODE", "a", "8", "OK"),
             (8, at(26), "RESET_CODE", "a", "8", "MISSING"), (9, at(5), "VERIFY_CODE", "b", "1", "MISSING"), (10, at(4), "VERIFY_CODE", "b", None, "MISMATCH"),
             (11, at(4), "VERIFY_CODE", "B", "1", "MISSING"), (12, at(4), "VERIFY_CODE", None, "1", "MISSING")]
    changes = spark.createDataFrame([t[:5] for t in tries], "change_id long, ts timestamp, kind string, email string, code string")
    assert {r["change_id"]: r["result"] for r in match_expiring_codes(mail, changes).collect()} == {t[0]: t[5] for t in tries}
