"""Views counted by a stream that stops after every few clicks, on clicks made up for the test."""

from datetime import date, datetime, timedelta

from gavel.operators.activity import view_counts
from gavel.streaming import views

T0 = datetime(2026, 11, 2)
CLICKS = "click_id long, ts timestamp, kind string, user_id long, product_id long"


def test_restarts_change_no_count(spark, tmp_path):
    def click(i, hours, product, kind="VIEW"):
        return i, T0 + timedelta(hours=hours), kind, None, product

    again = click(1, 1, 7)
    arrivals = [[again, click(2, 1, 8), again], [again, click(3, 23.9, 8), click(4, 24, 7), click(5, 24.1, 99)],
                [click(6, 23.5, 8), click(7, 40, 7, "WATCH"), click(8, 60, 8)], [again, click(9, 60, 7), click(9, 60, 7)]]
    for rows in arrivals:
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        views.start(spark.readStream.schema(CLICKS).parquet(f"{tmp_path}/in"), f"{tmp_path}/out").awaitTermination()
    products = spark.createDataFrame([(7, 10), (8, None), (9, 1)], "id long, view_count long")
    found = views.top_viewed(spark, f"{tmp_path}/out", products).collect()
    days = [date(2026, 11, d) for d in (2, 3, 4)]
    assert sorted(map(tuple, found)) == [(days[0], 1, 8, 3), (days[0], 2, 7, 1), (days[1], 1, 7, 1), (days[2], 1, 7, 1), (days[2], 2, 8, 1)]
    clicks = spark.createDataFrame([r for rows in arrivals for r in rows], CLICKS)
    running = views.running_counts(spark, f"{tmp_path}/out", products)
    assert sorted(map(tuple, running.collect())) == sorted(map(tuple, view_counts(products, clicks).collect()))
