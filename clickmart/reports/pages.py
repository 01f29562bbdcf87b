"""Page-level reports, built from events that have a `page_location`.

A page is a URL without its query string and fragment, compared by exact match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from clickmart.functions.measures import STAGE_TOTALS
from clickmart.functions.ratios import percent
from clickmart.operators.joins import lookup_join
from clickmart.operators.marts import stage_flag
from clickmart.sources.scratch import materialize

MAX_HEAVY_VIEWERS = 63
"""Maximum number of top viewers, by distinct pages, tracked in each page's bitmask (one long)."""


def _normalised_page_url() -> Column:
    return nullif(regexp_extract("page_location", "^[^?#]*", 0), lit("")).alias("page")


def landing_page_performance(events: DataFrame) -> DataFrame:
    """Count visits, single-page visits and funnel stages reached per landing page.

    A visit consists of the timestamped events for one user and session id. Its landing page is its
    first page, or null if it has none. Timestamp ties are broken by page URL, ascending.
    """
    valid_events = events.dropna(
        subset=["user_pseudo_id", "session_id", "event_timestamp"]
    )
    first_view = F.min(when(isnotnull("page"), struct("event_timestamp", "page")))
    flags = {
        name: stage_flag(flag.removeprefix("is_"))
        for name, flag in STAGE_TOTALS.items()
    }
    visits = (
        valid_events.select("*", _normalised_page_url())
        .groupBy("user_pseudo_id", "session_id")
        .agg(
            first_view["page"].alias("landing_page"),
            (F.min("page") == F.max("page")).alias("single_page"),
            *[F.max(flag).alias(name) for name, flag in flags.items()],
        )
    )
    pages = visits.groupBy("landing_page").agg(
        count("*").alias("visits"),
        count_if("single_page").alias("single_page_visits"),
        *[F.sum(name).alias(name) for name in flags],
    )
    return pages.withColumn("conversion_rate_pct", percent("purchases", "visits"))


def products_viewed_together(
    events: DataFrame, marker: str, per_page: int = 10
) -> DataFrame:
    """For each page whose URL contains `marker`, find the others with the most similar viewers.

    `similarity` is the Jaccard index of the viewer sets. Ties are broken by page URL, ascending.

    A bot that views everything would generate every page pair, so up to `MAX_HEAVY_VIEWERS` heavy
    viewers are tracked in a bitmask. Pages with the same bitmask get the same overlap from heavy
    viewers, so only those with the fewest viewers can rank on that overlap alone. Heavy viewers
    generate pairs with only those candidate pages, which does not change the result.
    """
    item_views = events.filter(
        "event_name = 'view_item' AND user_pseudo_id IS NOT NULL"
    )
    views = item_views.select(
        col("user_pseudo_id").alias("viewer"), _normalised_page_url()
    )
    views = materialize(views.filter(col("page").contains(marker)).distinct())
    top_viewers = (
        views.groupBy("viewer")
        .count()
        .orderBy(desc("count"), "viewer")
        .limit(MAX_HEAVY_VIEWERS)
    )
    # Skip viewers with few pages: they generate few pairs and would only add more bitmask groups.
    heavy_viewers = top_viewers.filter(F.pow("count", 2) > views.count()).select(
        "viewer", expr("shiftleft(1L, row_number() OVER (ORDER BY viewer) - 1) AS bit")
    )
    views = views.join(broadcast(materialize(heavy_viewers)), "viewer", "left").fillna(
        0, "bit"
    )
    pages = views.groupBy("page").agg(
        count("*").alias("viewers"), bit_or("bit").alias("bits")
    )
    pages = materialize(pages)
    least_viewed = _top_n_per_group(
        pages, per_page + 1, "bits", "viewers", "page"
    ).select("page", "place")
    candidates = lookup_join(views, least_viewed, ["page"], "left").filter(
        "bit = 0 OR place IS NOT NULL"
    )

    co_views = lookup_join(
        views, candidates.selectExpr("viewer", "page AS related_page"), ["viewer"]
    )
    pairs = co_views.filter("page <> related_page").groupBy("page", "related_page")
    pairs = lookup_join(
        pairs.agg(count_if(col("bit") == 0).alias("people")), pages, ["page"]
    )
    related_pages = pages.toDF("related_page", "related_viewers", "related_bits")
    scored = lookup_join(pairs, related_pages, ["related_page"]).selectExpr(
        "page",
        "related_page",
        "people + bit_count(bits & related_bits) AS shared_viewers",
        "shared_viewers / (viewers + related_viewers - shared_viewers) AS similarity",
    )
    return _top_n_per_group(
        scored, per_page, "page", desc("similarity"), "related_page"
    ).selectExpr(
        "page", "place AS related_rank", "related_page", "shared_viewers", "similarity"
    )


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Tasks prune rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
