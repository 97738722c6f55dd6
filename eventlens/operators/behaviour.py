"""User behaviour and business reports over decoded events.

All inputs are valid events from :func:`eventlens.operators.ingest.decode_events`.
Grouped reports rely on map-side partial aggregation, so a key that carries a
large share of the traffic (a crawler account, a busy service) is reduced
inside every task before the shuffle. Rankings are distributed top-k
(``orderBy().limit()``), or ranking windows whose row limit Spark applies
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numeric import exact_sum
from eventlens.functions.numeric import health_band, percent_2dp
from eventlens.functions.timeutil import Instant, ts_lit
from eventlens.model import UNKNOWN
from eventlens.operators.windows import window_start as floor_to_width

# ASCII white space parts the terms of a query and the tokens of an event.
_WHITESPACE = r"[ \t\n\x0B\f\r]+"


def _time_range(df: DataFrame, start: Instant | None, end: Instant | None, col: str = "event_ts") -> DataFrame:
    if start is not None:
        df = df.filter(F.col(col) >= ts_lit(start))
    if end is not None:
        df = df.filter(F.col(col) <= ts_lit(end))
    return df


def _ranked_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Distributed top-k, then a 1-based rank over the at most ``n`` rows kept."""
    if n < 1:
        raise ValueError("n must be at least 1")
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def session_parts(events: DataFrame) -> DataFrame:
    """What the events add to each (user_id, session_id): sums that ``merge_session_parts`` can add up with others.

    ``last_view`` is the latest page view with a page, ties to the greatest page.
    """
    et = F.col("event_type")
    is_view = et == "pageview"
    is_purchase = et == "purchase"
    rows = events.filter(et.isin("pageview", "purchase") & F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    last_view = F.when(is_view & F.col("page").isNotNull(), F.struct(F.col("event_ts"), F.col("page")))
    return rows.groupBy("user_id", "session_id").agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count_if(is_view).cast("int").alias("page_count"),
        F.count_if(is_purchase).cast("int").alias("purchase_count"),
        F.coalesce(F.sum(F.when(is_view, F.col("duration_ms"))), F.lit(0)).cast("long").alias("total_duration_ms"),
        F.coalesce(exact_sum(F.when(is_purchase, F.col("amount_usd"))), F.lit(0.0)).alias("total_spent_usd"),
        F.max(last_view).alias("last_view"),
    )


def merge_session_parts(parts: DataFrame) -> DataFrame:
    """One row per session from parts that share no event."""
    return parts.groupBy("user_id", "session_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("page_count").cast("int").alias("page_count"),
        F.sum("purchase_count").cast("int").alias("purchase_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        exact_sum(F.col("total_spent_usd")).alias("total_spent_usd"),
        F.max("last_view").alias("last_view"),
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id) of page views and purchases.

    Start and end are the first and last event time; totals default to 0;
    ``last_page`` is the page of the latest page view with a page, ties to the
    greatest page, NULL when there is none.
    """
    return session_parts(events).withColumn("last_page", F.col("last_view.page")).drop("last_view")


def user_visits(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits per user: activity without a pause longer than ``gap``, whatever the session ids say.

    Events of one slice of time as long as ``gap`` always belong together, so they
    are added up first, inside each task. Only those sums are put in order per
    user, and their number depends on the time covered, not on the user's traffic.
    The size of decoded events is estimated far too low, so the join is told not to
    send one side to every task.
    """
    width = int(gap.total_seconds() * 1_000_000)
    view, purchase, micros = F.col("event_type") == "pageview", F.col("event_type") == "purchase", F.unix_micros("event_ts")
    seen = F.when(view & F.col("page").isNotNull(), F.struct("event_ts", "page"))
    slices = events.filter((view | purchase) & F.col("user_id").isNotNull()).groupBy("user_id", (micros - F.pmod(micros, F.lit(width))).alias("slice"), "session_id").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count_if(view).alias("views"), F.count_if(purchase).alias("bought"),
        exact_sum(F.when(purchase, F.col("amount_usd"))).alias("spent"), F.min(seen).alias("entry"), F.max(seen).alias("exit"),
    )
    in_time = Window.partitionBy("user_id").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    bounds = slices.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = bounds.select("user_id", "slice", F.when(pause <= width, 0).otherwise(1).alias("starts"))
    visits = starts.select("user_id", "slice", F.sum("starts").over(in_time).cast("int").alias("visit_no"))
    return slices.join(visits.hint("merge"), ["user_id", "slice"]).groupBy("user_id", "visit_no").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("views").alias("pageviews"), F.sum("bought").alias("purchases"), F.countDistinct("session_id").alias("session_ids"),
        F.coalesce(exact_sum(F.col("spent")), F.lit(0.0)).alias("spent_usd"),
        F.min("entry").getField("page").alias("entry_page"), F.max("exit").getField("page").alias("exit_page"),
    )


def user_drilldown(sessions: DataFrame, user_id: str) -> DataFrame:
    """All sessions of one user (exact text), ordered by session id."""
    return sessions.filter(F.col("user_id") == user_id).orderBy("session_id")


#: Shares into which the funnel deals out each user's events.
_SALTS = 16


def conversion_funnel(
    events: DataFrame,
    steps: Sequence[str] = ("pageview", "purchase"),
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Users reaching each ordered step and the step-to-step rate.

    Step 1 is reached at a user's first event of its type; step k at the first
    event of step k's type strictly after step k-1 was reached. Each step is an
    aggregate per user (partial, so a very active user is reduced map-side)
    joined to the events of the next step. Those events are dealt out over
    ``_SALTS`` shares of each user and each share keeps its first, so no task
    holds a very active user's whole history. The size of decoded events is estimated
    far too low, so the join is told not to send one side to every task.
    """
    if not steps:
        raise ValueError("give at least one step")
    rows = _time_range(events.filter(F.col("user_id").isNotNull()), start, end).select("user_id", "event_type", "event_ts")
    reached = rows.filter(F.col("event_type") == steps[0]).groupBy("user_id").agg(F.min("event_ts").alias("t"))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step"), "users")]
    for i, step in enumerate(steps[1:], start=2):
        shares = reached.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        later = rows.filter(F.col("event_type") == step).withColumn("_salt", F.pmod(F.xxhash64("event_ts"), F.lit(_SALTS)).cast("int"))
        later = later.join(shares.hint("merge"), ["user_id", "_salt"]).filter(F.col("event_ts") > F.col("t"))
        later = later.groupBy("user_id", "_salt").agg(F.min("event_ts").alias("event_ts"))
        reached = later.groupBy("user_id").agg(F.min("event_ts").alias("t"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(i).alias("step"), "users"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step"))
    prev = F.lag("users").over(Window.orderBy("step"))
    rate = F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
        F.when(prev > 0, F.col("users") / prev.cast("double"))
    )
    return out.select(
        F.col("step").cast("int"), names.alias("event_type"), F.col("users").cast("long"), rate.alias("rate")
    ).orderBy("step")


def top_pages(events: DataFrame, start: Instant | None = None, end: Instant | None = None, n: int = 10) -> DataFrame:
    """Most viewed pages (exact text, query string included) with mean duration."""
    rows = _time_range(events.filter((F.col("event_type") == "pageview") & F.col("page").isNotNull()), start, end)
    grouped = rows.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"), F.avg("duration_ms").cast("double").alias("avg_duration_ms")
    )
    ranked = _ranked_top(grouped, [F.col("views").desc(), F.col("page").asc()], n)
    return ranked.select("rank", "page", "views", "avg_duration_ms").orderBy("rank")


def top_items(events: DataFrame, start: Instant | None = None, end: Instant | None = None, n: int = 10) -> DataFrame:
    """Best-selling items by revenue, with purchase counts."""
    rows = _time_range(events.filter((F.col("event_type") == "purchase") & F.col("item_id").isNotNull()), start, end)
    grouped = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(exact_sum(F.col("amount_usd")), F.lit(0.0)).alias("revenue_usd"),
    )
    order = [F.col("revenue_usd").desc(), F.col("purchases").desc(), F.col("item_id").asc()]
    return _ranked_top(grouped, order, n).select("rank", "item_id", "purchases", "revenue_usd").orderBy("rank")


def search_terms(query: str) -> list[str]:
    """Lower-cased query terms split on white space, empty terms dropped."""
    return [t for t in re.split(_WHITESPACE, query.lower()) if t]


def _tokens(col: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), _WHITESPACE)


def search_events(
    events: DataFrame,
    query: str,
    n: int = 50,
    event_type: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Events whose message or page holds every query term as a token, newest first.

    Tokens are the lower-cased field split on white space. A cheap substring
    test on each term runs before the tokenising, and the ranking is a
    distributed top-k.
    """
    terms = search_terms(query)
    rows = _time_range(events, start, end)
    if event_type:
        rows = rows.filter(F.col("event_type") == event_type)
    if not terms:
        return rows.select("topic", "partition", "offset", "event_ts", "event_type", "page", "message").limit(0)
    text = F.lower(F.concat_ws(" ", F.col("message"), F.col("page")))
    for term in terms:
        rows = rows.filter(text.contains(term))
    tokens = F.array_union(_tokens("message"), _tokens("page"))
    for term in terms:
        rows = rows.filter(F.array_contains(tokens, term))
    order = [F.col("event_ts").desc(), F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    out = rows.select("topic", "partition", "offset", "event_ts", "event_type", "page", "message")
    return out.orderBy(*order).limit(n)


def event_text_index(events: DataFrame) -> DataFrame:
    """One row per event and distinct term of its message and page, with the number of times it stands there.

    Terms are the tokens that ``search_events`` compares, so an event has a row for
    every term of a query exactly when the search finds it.
    """
    tokens = F.filter(F.concat(_tokens("message"), _tokens("page")), lambda t: t != "")
    key = ["topic", "partition", "offset", "event_ts"]
    return events.select(*key, F.explode(tokens).alias("term")).groupBy("term", *key).agg(F.count(F.lit(1)).alias("occurrences"))


def indexed_matches(index: DataFrame, query: str, start: Instant | None = None, end: Instant | None = None) -> DataFrame:
    """Keys of the events that have a row for every term of the query: the intersection of the terms' posting lists."""
    terms = sorted(set(search_terms(query)))
    rows = _time_range(index.filter(F.col("term").isin(terms)), start, end)
    hits = rows.groupBy("event_date", "topic", "partition", "offset", "event_ts").agg(F.count("*").alias("terms"))
    return hits.filter(F.col("terms") == len(terms)).drop("terms") if terms else hits.drop("terms").limit(0)


def search_facets(matches: DataFrame) -> DataFrame:
    """Matching events by date, event type, region and severity, with the latest of each value; NULL values give no row."""
    values = {"event_date": F.to_date("event_ts").cast("string"), **{c: F.col(c) for c in ("event_type", "region", "severity")}}
    facets = F.array(*[F.struct(F.lit(name).alias("facet"), value.alias("value")) for name, value in values.items()])
    rows = matches.select("event_ts", F.inline(facets)).filter(F.col("value").isNotNull())
    return rows.groupBy("facet", "value").agg(F.count("*").alias("events"), F.max("event_ts").alias("last_seen"))


def user_summary(events: DataFrame) -> DataFrame:
    """Per user: first and last seen, page views, purchases, sessions and spend."""
    et = F.col("event_type")
    rows = events.filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_if(et == "pageview").alias("pageviews"),
        F.count_if(et == "purchase").alias("purchases"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(exact_sum(F.when(et == "purchase", F.col("amount_usd"))), F.lit(0.0)).alias("spent_usd"),
    )


def daily_kpis(events: DataFrame) -> DataFrame:
    """Per UTC date: events per type, revenue, error rate, active users and sessions."""
    et = F.col("event_type")
    grouped = events.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count_if(et == "pageview").alias("pageviews"),
        F.count_if(et == "purchase").alias("purchases"),
        F.count_if(et == "system_error").alias("errors"),
        F.count(F.lit(1)).alias("_all"),
        F.coalesce(exact_sum(F.when(et == "purchase", F.col("amount_usd"))), F.lit(0.0)).alias("revenue_usd"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return grouped.select(
        "event_date",
        "pageviews",
        "purchases",
        "errors",
        "revenue_usd",
        percent_2dp(F.col("errors"), F.col("_all")).alias("error_rate"),
        "active_users",
        "sessions",
    )


def daily_user_activity(events: DataFrame, limit_ms: int = 1000) -> DataFrame:
    """One row per UTC date and user (NULL too) with views, purchases and spend, and how durations lie about ``limit_ms``."""
    view, purchase, ms = F.col("event_type") == "pageview", F.col("event_type") == "purchase", F.when(F.col("event_type") == "pageview", F.col("duration_ms")).cast("long")
    return events.filter(view | purchase).groupBy(F.to_date("event_ts").alias("event_date"), "user_id").agg(
        F.count_if(view).alias("views"), F.count_if(purchase).alias("bought"), exact_sum(F.when(purchase, F.col("amount_usd"))).alias("spent"),
        F.count(ms).alias("timed"), F.count_if(ms < limit_ms).alias("below"), F.max(F.when(ms < limit_ms, ms)).alias("lower"), F.min(F.when(ms >= limit_ms, ms)).alias("upper"),
    )


def automated_users(activity: DataFrame, min_views: int = 20, limit_ms: int = 1000) -> DataFrame:
    """Users with at least ``min_views`` timed page views whose median duration is below ``limit_ms``, from their daily activity.

    The median of an even number is the mean of the middle two. Whether it is below the
    limit follows from how many views are below it and, if these are exactly half, from
    the two nearest to the limit, so no user's views are ever sorted.
    """
    users = activity.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("timed").alias("timed"), F.sum("below").alias("below"), F.max("lower").alias("lower"), F.min("upper").alias("upper")
    )
    half = (2 * F.col("below") == F.col("timed")) & (F.col("lower") + F.col("upper") < 2 * limit_ms)
    return users.filter((F.col("timed") >= min_views) & ((2 * F.col("below") > F.col("timed")) | half)).select("user_id")


def daily_people_kpis(activity: DataFrame, automated: DataFrame) -> DataFrame:
    """Per UTC date: views, purchases, revenue and users without the ``automated`` ones (``user_id``), whose events are only counted."""
    rows = activity.join(automated.select("user_id", F.lit(True).alias("_automated")), "user_id", "left")
    human = F.col("_automated").isNull()
    total = lambda value, rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0))
    return rows.groupBy("event_date").agg(
        total(F.col("views") + F.col("bought"), ~human).alias("automated_events"), total(F.col("views"), human).alias("pageviews"), total(F.col("bought"), human).alias("purchases"),
        F.coalesce(exact_sum(F.when(human, F.col("spent"))), F.lit(0.0)).alias("revenue_usd"), F.count(F.when(human, F.col("user_id"))).alias("people"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per week in which users were first seen and later week: how many of them came back, and what they spent.

    Weeks start on Monday. Each user's events become one row a week first.
    """
    purchase = F.col("event_type") == "purchase"
    rows = events.filter(F.col("event_type").isin("pageview", "purchase") & F.col("user_id").isNotNull())
    weekly = rows.groupBy("user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")).agg(exact_sum(F.when(purchase, F.col("amount_usd"))).alias("spent"))
    since = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("active_users"), F.coalesce(exact_sum(F.col("spent")), F.lit(0.0)).alias("spent_usd")
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"), "spent_usd"
    )


def service_error_summary(events: DataFrame) -> DataFrame:
    """Errors per UTC date, service and error code, split by exact severity."""
    rows = events.filter(F.col("event_type") == "system_error")
    sev = F.col("severity")
    return rows.groupBy(
        F.to_date("event_ts").alias("event_date"),
        F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("service"),
        "error_code",
    ).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(sev == "info").alias("info"),
        F.count_if(sev == "warning").alias("warning"),
        F.count_if(sev == "error").alias("error"),
        F.count_if(sev == "critical").alias("critical"),
    )


def error_rate_series(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Error rate per epoch-aligned window straight from events, with its gauge band."""
    grouped = events.groupBy(floor_to_width(F.col("event_ts"), width_minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("event_type") == "system_error").alias("errors")
    )
    rate = percent_2dp(F.col("errors"), F.col("total"))
    return grouped.select("window_start", "total", "errors", rate.alias("error_rate"), health_band(rate).alias("band"))


def top_error_messages(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent messages per service (exact text), for triage."""
    rows = events.filter((F.col("event_type") == "system_error") & F.col("message").isNotNull())
    grouped = rows.groupBy(F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("service"), "message").agg(
        F.count(F.lit(1)).alias("errors"), F.max("event_ts").alias("last_seen")
    )
    order = Window.partitionBy("service").orderBy(F.col("errors").desc(), F.col("message").asc())
    ranked = grouped.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("service", "rank", "message", "errors", "last_seen")


# Session length bands (label, lower bound in seconds, upper bound in seconds), lower bound included.
SESSION_BANDS = (
    ("single event", None, None),
    ("under 1m", 0.0, 60.0),
    ("1m-5m", 60.0, 300.0),
    ("5m-30m", 300.0, 1800.0),
    ("30m-2h", 1800.0, 7200.0),
    ("2h+", 7200.0, None),
)


def session_length_report(sessions: DataFrame) -> DataFrame:
    """How long sessions last: sessions, share, and mean pages and purchases per band.

    A session with one event is its own band; the others are banded by
    ``ended_at - started_at``. Every band is listed, empty ones with 0 and NULL
    means. One global aggregate of conditional sums, so no band ever lands in
    a single task.
    """
    length = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    single = (F.col("page_count") + F.col("purchase_count")) == 1
    aggs = []
    for label, lo, hi in SESSION_BANDS:
        if lo is None and hi is None:
            cond = single
        else:
            cond = ~single
            if lo is not None:
                cond = cond & (length >= lo)
            if hi is not None:
                cond = cond & (length < hi)
        key = label.replace(" ", "_").replace("+", "p").replace("-", "_")
        aggs += [
            F.count_if(cond).alias(f"n_{key}"),
            F.avg(F.when(cond, F.col("page_count"))).alias(f"p_{key}"),
            F.avg(F.when(cond, F.col("purchase_count"))).alias(f"b_{key}"),
        ]
    totals = sessions.agg(*aggs, F.count(F.lit(1)).alias("_all"))
    parts = []
    for label, _, _ in SESSION_BANDS:
        key = label.replace(" ", "_").replace("+", "p").replace("-", "_")
        parts.append(f"'{label}', `n_{key}`, `p_{key}`, `b_{key}`")
    out = totals.selectExpr(f"stack({len(SESSION_BANDS)}, {', '.join(parts)}) as (band, sessions, avg_pages, avg_purchases)", "_all")
    share = F.when(F.col("_all") > 0, F.col("sessions") / F.col("_all").cast("double")).otherwise(F.lit(0.0))
    return out.select(
        "band", F.col("sessions").cast("long"), share.alias("share"), F.col("avg_pages").cast("double"), F.col("avg_purchases").cast("double")
    )
