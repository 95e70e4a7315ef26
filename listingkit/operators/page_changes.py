"""What each new fetch of a result page changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions.parse import lenient_double, positive_finite
from listingkit.operators.history import has_sku
from listingkit.plans.bronze import distinct_ok_pages, listing_fields
from listingkit.sources.cards import explode_cards, page_cards


def _fetch_order(pages: DataFrame) -> DataFrame:
    """Per fetch: the next fetch of the same url, and whether there is an earlier one.

    A busy url may have a large share of all fetches.  So fetches are put in
    order within each url and day, and a day's ends are linked through one row per
    url and day.
    """
    fetches = pages.select("page_id", "url", F.struct("fetched_at", "page_id").alias("at")).dropDuplicates(["page_id"])
    fetches = fetches.withColumn("day", F.to_date("at.fetched_at"))
    days = fetches.groupBy("url", "day").agg(F.min("at").alias("first"))
    by_url = Window.partitionBy("url").orderBy("day")
    days = days.select(
        F.col("url").alias("day_url"),
        F.col("day").alias("url_day"),
        F.lead("first").over(by_url).alias("next_day"),
        F.lag("first").over(by_url).isNotNull().alias("later_day"),
    )
    within = Window.partitionBy("url", "day").orderBy("at")
    linked = fetches.select(
        "page_id", "url", "day", F.lead("at").over(within).alias("next"), F.lag("at").over(within).isNotNull().alias("later")
    ).join(days, (F.col("url") == F.col("day_url")) & (F.col("day") == F.col("url_day")))
    return linked.select(
        F.col("page_id").alias("fetch"),
        F.coalesce("next.page_id", "next_day.page_id").alias("next_fetch"),
        (F.col("later") | F.col("later_day")).alias("compared"),
    )


def result_page_changes(pages: DataFrame) -> DataFrame:
    """Listings that appeared, vanished or got another price since the url's previous fetch.

    Successful fetches with a body count, each page_id once, pages without cards
    too; a url's first fetch gives no rows.  Cards without an id are left out,
    and of several with one id the first on the page counts.  Every page is parsed
    once: its listings stand for themselves and, as the earlier state, for the next fetch.
    """
    ok = distinct_ok_pages(pages)
    rows = listing_fields(explode_cards(page_cards(ok))).where(has_sku())
    price = positive_finite(lenient_double("price"))
    shown = rows.groupBy("page_id", "sku").agg(F.min(F.struct("pos", price.alias("price"))).alias("card"))
    shown = shown.join(_fetch_order(ok), F.col("page_id") == F.col("fetch"))

    def state(fetch, now: bool):
        return F.struct(fetch.alias("page_id"), F.lit(now).alias("now"), F.col("card.price").alias("price"))

    states = F.array(state(F.when(F.col("compared"), F.col("fetch")), True), state(F.col("next_fetch"), False))
    sides = shown.select("sku", F.explode(states).alias("s")).select("sku", "s.*").where("page_id is not null")
    pairs = sides.groupBy("page_id", "sku").agg(
        F.bool_or("now").alias("now"),
        F.bool_or(~F.col("now")).alias("before"),
        F.max(F.when(~F.col("now"), F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("now"), F.col("price"))).alias("price"),
    )
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "gone").when(F.col("old_price") != F.col("price"), "price")
    return pairs.select("page_id", "sku", change.alias("change"), "old_price", "price").where("change is not null")
