"""What visitors and sellers do between snapshots: watching, viewing, asking, adding text, cancelling.

Logs may deliver an entry twice; entries with equal ids count once. Requests on
unknown products or from the wrong user change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.ordered_fold import ColumnBuffer, ordered_fold

#: Fewest characters of a reason to become a seller.
REASON_CHARS = 10


def toggle_watchlists(watchlists: DataFrame, clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """The watchlists after the log: a pair's membership flips with each WATCH click.

    Only the parity of a pair's clicks matters, so they are counted, not replayed;
    a pair that the log adds carries the time of its last click."""
    clicks = clicks.where((F.col("kind") == "WATCH") & F.col("user_id").isNotNull()).dropDuplicates(["click_id"])
    clicks = clicks.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    clicks = clicks.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    marks = watchlists.select("user_id", "product_id", F.lit(0).alias("flip"), F.col("created_at").alias("since"), F.lit(1).alias("here"))
    flips = clicks.select("user_id", "product_id", F.lit(1).alias("flip"), F.col("ts").alias("since"), F.lit(0).alias("here"))
    pairs = marks.unionByName(flips).groupBy("user_id", "product_id").agg(
        F.sum("flip").alias("flips"), F.max("here").alias("here"),
        F.max(F.when(F.col("here") == 1, F.col("since"))).alias("kept_since"), F.max(F.when(F.col("flip") == 1, F.col("since"))).alias("last"),
    )
    since = F.when(F.col("flips") == 0, F.col("kept_since")).otherwise(F.col("last"))
    return pairs.where((F.col("flips") + F.col("here")) % 2 == 1).select("user_id", "product_id", since.alias("created_at"))


def watchlist_cards(watchlists: DataFrame, cards: DataFrame, products: DataFrame) -> DataFrame:
    """Each watched product's card for each user, with its place in the user's list, newest product first (unknown dates before all).
    Without a primary image, the product's own thumbnail is shown."""
    newest = Window.partitionBy("user_id").orderBy(F.col("listed_at").desc_nulls_first(), F.col("product_id").desc())
    own = products.select(F.col("id").alias("product_id"), F.col("created_at").alias("listed_at"), F.col("thumbnail").alias("own_thumbnail"))
    listed = cards.join(own, "product_id").withColumn("thumbnail", F.coalesce("thumbnail", "own_thumbnail"))
    watched = watchlists.select("user_id", "product_id").distinct().join(listed, "product_id")
    return watched.withColumn("position", F.row_number().over(newest)).select("user_id", "position", *cards.columns)


def view_counts(products: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every product's stored view count plus its views in the log."""
    seen = clicks.where(F.col("kind") == "VIEW").dropDuplicates(["click_id"]).groupBy("product_id").agg(F.count("*").alias("new_views"))
    total = F.coalesce("view_count", F.lit(0)) + F.coalesce("new_views", F.lit(0))
    return products.withColumnRenamed("id", "product_id").join(seen, "product_id", "left").select(
        "product_id", F.coalesce("new_views", F.lit(0)).alias("new_views"), total.alias("view_count"))


def pending_upgrades(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Open requests of bidders to become sellers, with who asks."""
    bidders = users.where(F.col("role") == "BIDDER").select(F.col("id").alias("user_id"), "email", "full_name", "rating_score", "rating_count")
    asked = requests.where(F.col("status") == "PENDING").withColumnRenamed("id", "request_id")
    return asked.join(bidders, "user_id").select(
        "request_id", "user_id", "email", "full_name", "rating_score", "rating_count", "reason", "created_at")


_ADMITTED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("admitted", T.BooleanType())])


def _one_open_request(batches: Iterator[dict]) -> Iterator[dict]:
    """Admits a user's request only when all those before it are decided; stored ones are in already."""
    buffer, user, free_from = ColumnBuffer(_ADMITTED.fieldNames()), None, 0
    for c in batches:
        for owner, number, stored, asked, closed in zip(c["user_id"], c["request_id"], c["stored"], c["asked_us"], c["closed_us"]):
            if owner != user:
                user, free_from = owner, 0
            admitted = stored or asked >= free_from
            if admitted:
                free_from = max(free_from, closed)
            buffer.add(request_id=number, admitted=admitted)
            if buffer.full():
                yield buffer.take()
    yield buffer.take()


def upgrade_workflow(requests: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Every request to become a seller, stored or in the log, with its status after the log.

    REFUSED are requests of unknown users, with a short reason, or made while another one is open. The latest
    decision stands, but one approval is enough to make the user a seller (``makes_seller``). A decision counts
    if it isn't earlier than its request, and comes first if a new request has the same time."""
    stored = requests.select(F.col("id").alias("request_id"), "user_id", "reason", "status", "created_at", F.lit(True).alias("stored"))
    asked = changes.where((F.col("kind") == "ASK_UPGRADE") & F.col("upgrade_id").isNotNull()).groupBy("upgrade_id").agg(
        F.min(F.struct("ts", "change_id", "user_id", "text")).alias("first")).select("upgrade_id", "first.*")
    asked = asked.select(
        F.col("upgrade_id").alias("request_id"), "user_id", F.col("text").alias("reason"), F.lit("PENDING").alias("status"),
        F.col("ts").alias("created_at"), F.lit(False).alias("stored"))
    every = stored.unionByName(asked.join(stored.select("request_id"), "request_id", "left_anti"))
    approved = F.coalesce("approved", F.lit(False))
    verdicts = changes.where(F.col("kind") == "DECIDE_UPGRADE").select(F.col("upgrade_id").alias("request_id"), "ts", "change_id", approved.alias("yes"))
    verdicts = verdicts.join(every.where(F.col("user_id").isNotNull()).select("request_id", "created_at"), "request_id")
    verdicts = verdicts.where(F.coalesce(F.col("ts") >= F.col("created_at"), F.lit(True))).groupBy("request_id").agg(
        F.min("ts").alias("closed_at"), F.max(F.struct("ts", "change_id", "yes")).alias("final"), F.max("yes").alias("ever"))
    every = every.join(verdicts, "request_id", "left")
    known = every.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    closed = F.when(F.col("status") != "PENDING", 0).otherwise(F.coalesce(F.unix_micros("closed_at"), F.lit((1 << 63) - 1)))
    valid = known.where(F.col("stored") | (F.length("reason") >= REASON_CHARS)).select(
        "user_id", "request_id", "stored", F.coalesce(F.unix_micros("created_at"), F.lit(0)).alias("asked_us"), closed.alias("closed_us"))
    admitted = ordered_fold(valid, ["user_id"], ["asked_us", "request_id"], _one_open_request, _ADMITTED).where("admitted")
    stands = F.col("stored") | F.col("admitted").isNotNull()
    status = F.when(~stands, "REFUSED").when(F.col("final").isNull(), F.col("status")).when(F.col("final.yes"), "APPROVED").otherwise("REJECTED")
    return every.join(admitted, "request_id", "left").select(
        "request_id", "user_id", "reason", "created_at", status.alias("status"), F.when(stands, F.col("final.ts")).alias("decided_at"),
        (stands & F.coalesce("ever", F.lit(False))).alias("makes_seller"))


def _filled(text: Column) -> Column:
    return F.length(F.trim(text)) > 0


def apply_questions(questions: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """The questions after the log: new ones are added, and the seller's latest answer to each stands.

    Blank questions and answers, and answers given before their question, don't count."""
    sellers = products.select(F.col("id").alias("product_id"), "seller_id")
    asked = changes.where((F.col("kind") == "ASK") & _filled(F.col("text"))).dropDuplicates(["question_id"]).select(
        F.col("question_id").alias("id"), "product_id", "user_id", F.col("text").alias("question"),
        F.lit(None).cast("string").alias("answer"), F.col("ts").alias("created_at"), F.lit(None).cast("timestamp").alias("answered_at"))
    asked = asked.join(questions.select("id"), "id", "left_anti").join(sellers.select("product_id"), "product_id", "left_semi")
    every = questions.unionByName(asked)
    replies = changes.where((F.col("kind") == "ANSWER") & _filled(F.col("text"))).select(
        F.col("question_id").alias("id"), F.col("user_id").alias("seller_id"), "ts", "change_id", "text")
    owned = every.select("id", "product_id", "created_at").join(sellers, "product_id")
    latest = replies.join(owned, ["id", "seller_id"]).where(F.coalesce(F.col("ts") >= F.col("created_at"), F.lit(True)))
    latest = latest.groupBy("id").agg(F.max(F.struct("ts", "change_id", "text")).alias("reply"))
    new = F.col("reply").isNotNull()
    return every.join(latest, "id", "left").select(
        "id", "product_id", "user_id", "question", F.when(new, F.col("reply.text")).otherwise(F.col("answer")).alias("answer"),
        "created_at", F.when(new, F.col("reply.ts")).otherwise(F.col("answered_at")).alias("answered_at"))


def append_descriptions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Each product's description with its seller's additions below it, each under its time, in order."""
    added = changes.where((F.col("kind") == "ADD_TEXT") & _filled(F.col("text"))).dropDuplicates(["change_id"])
    own = products.select(F.col("id").alias("product_id"), F.col("seller_id").alias("user_id"))
    entry = F.struct("ts", "change_id", F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm"), F.lit("\n"), F.col("text")).alias("entry"))
    notes = added.join(own, ["product_id", "user_id"]).groupBy("product_id").agg(F.array_sort(F.collect_list(entry)).alias("notes"))
    parts = F.concat(F.array(F.coalesce("description", F.lit(""))), F.coalesce(F.col("notes.entry"), F.array().cast("array<string>")))
    return products.withColumnRenamed("id", "product_id").join(notes, "product_id", "left").select(
        "product_id", F.coalesce(F.size("notes"), F.lit(0)).alias("additions"),
        F.when(F.col("notes").isNull(), F.col("description")).otherwise(F.array_join(parts, "\n\n")).alias("description"))


def cancel_transactions(changes: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales that their seller cancels: not paid, with a winner, and sold or past the deadline by the time of the request.

    The first such request counts; the winner's rating falls by one, even if they were rated already."""
    asked = changes.where(F.col("kind") == "CANCEL_SALE").select("product_id", F.col("user_id").alias("seller_id"), "ts")
    sales = products.where(F.col("winner_id").isNotNull()).select(
        F.col("id").alias("product_id"), "seller_id", "winner_id", F.col("status").alias("sale"), "end_time")
    awaits_payment = F.col("sale").isin("ACTIVE", "EXPIRED") & (F.col("end_time") < F.col("ts"))
    paid = orders.where(F.col("payment_status") == "PAID").select("product_id")
    valid = asked.join(sales, ["product_id", "seller_id"]).where((F.col("sale") == "SOLD") | awaits_payment)
    first = valid.groupBy("product_id", "seller_id", "winner_id").agg(F.min("ts").alias("cancelled_at"))
    return first.join(paid, "product_id", "left_anti").select(
        "product_id", "seller_id", "winner_id", F.lit("CANCELLED").alias("status"), F.lit(-1).alias("winner_score"), "cancelled_at")


def listing_funnel(products: DataFrame, clicks: DataFrame, watchlists: DataFrame, bids: DataFrame, orders: DataFrame) -> DataFrame:
    """How the listings of each category turn views into watchers, bidders, sales and payments.

    Each log is first reduced to what counts, then joined to its products' categories;
    a user active on several products of a category counts once there."""
    places = products.select(F.col("id").alias("product_id"), "category_id", F.col("status").alias("product_status"))

    def by_category(rows: DataFrame, **counts: Column) -> DataFrame:
        return rows.groupBy("category_id").agg(*(c.alias(n) for n, c in counts.items()))

    one = F.count(F.lit(1))
    views = clicks.where(F.col("kind") == "VIEW").dropDuplicates(["click_id"]).groupBy("product_id").agg(one.alias("n"))
    with_bids = bids.select("product_id", "bidder_id").distinct()
    parts = [
        by_category(places, listings=one, sold=F.count_if(F.col("product_status") == "SOLD")),
        by_category(places.join(views, "product_id"), views=F.sum("n")),
        by_category(places.join(watchlists, "product_id").select("category_id", "user_id").distinct(), watchers=F.count("user_id")),
        by_category(places.join(with_bids.select("product_id"), "product_id", "left_semi"), listings_with_bids=one),
        by_category(places.join(with_bids, "product_id").select("category_id", "bidder_id").distinct(), bidders=F.count("bidder_id")),
        by_category(places.join(orders.where(F.col("payment_status") == "PAID"), "product_id", "left_semi"), paid=one),
    ]
    names = ["listings", "views", "watchers", "listings_with_bids", "bidders", "sold", "paid"]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("category_id").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))


def seller_bidder_ties(products: DataFrame, bids: DataFrame) -> DataFrame:
    """How much of each seller's business each bidder bids on, and how rarely they win, for review of shill bidding."""
    own = products.where(F.col("seller_id").isNotNull()).select(F.col("id").alias("product_id"), "seller_id", "winner_id", F.col("status").alias("sale"))
    counted = bids.where(F.col("bidder_id").isNotNull()).groupBy("product_id", "bidder_id").agg(F.count("*").alias("n")).join(own, "product_id")
    won = F.count_if((F.col("sale") == "SOLD") & (F.col("winner_id") == F.col("bidder_id")))
    pairs = counted.groupBy("seller_id", "bidder_id").agg(F.sum("n").alias("bids"), F.count("*").alias("auctions"), won.alias("won"))
    sellers = counted.select("seller_id", "product_id").distinct().groupBy("seller_id").agg(F.count("*").alias("seller_auctions"))
    return pairs.join(sellers, "seller_id").select(
        "seller_id", "bidder_id", "bids", "auctions", "won", "seller_auctions", (F.col("auctions") / F.col("seller_auctions")).alias("seller_share"))
