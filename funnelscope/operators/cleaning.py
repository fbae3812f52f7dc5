"""Cleaning: one row per user, deduplicated events and orders of known users.

Every step is keyed by `user_id` (with time in the key where a very active user
could otherwise land in one task), so the work spreads over the cluster by
hash partitioning.  First-row-per-key choices are written as `min` over an
ordering struct: an aggregate that combines repeated rows before the shuffle and
whose winner is fully determined by the ordering, not by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.keys import minute_key, nulls_last, slice_key
from funnelscope.sources.store import keep_first

EVENT_COLUMNS = ["event_id", "user_id", "event_name", "timestamp", "product_id"]
ORDER_COLUMNS = ["order_id", "user_id", "order_amount", "payment_status", "order_timestamp"]
USER_COLUMNS = ["user_id", "signup_date", "country", "device_type", "traffic_source"]


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user_id: the earliest signup, device and source filled.

    Ties on signup_date go to the smallest (country, device_type,
    traffic_source), NULL last; a NULL signup ranks after any date.  Missing
    device_type and traffic_source become 'unknown'; country stays NULL.  Text
    is compared exactly, so 'Mobile' and 'mobile' stay different values.
    """
    best = keep_first(users.select(*USER_COLUMNS), ["user_id"],
                      ["signup_date", "country", "device_type", "traffic_source"])
    return best.select(
        "user_id", "signup_date", "country",
        F.coalesce("device_type", F.lit(config.UNKNOWN)).alias("device_type"),
        F.coalesce("traffic_source", F.lit(config.UNKNOWN)).alias("traffic_source"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One event per (user_id, event_name, timestamp): the smallest event_id.

    NULL equals NULL in the key.  A missing product_id becomes
    'UNKNOWN_PRODUCT' on every kept row, whatever the event.
    """
    return _first_events(events.select(*EVENT_COLUMNS))


def _first_events(events: DataFrame, extra_keys: tuple | list = ()) -> DataFrame:
    """The dedupe rule, with optional key columns derived from the timestamp."""
    keys = ["user_id", *extra_keys, "event_name", "timestamp"]
    best = keep_first(events, keys, ["event_id"])
    return best.select(
        "event_id", "user_id", "event_name", "timestamp",
        F.coalesce("product_id", F.lit(config.UNKNOWN_PRODUCT)).alias("product_id"),
        *extra_keys,
    )


def drop_orphans(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of `facts` whose user_id is a user_id of `users`; NULL ids are dropped.

    A semi join: every matching row is kept once, whatever the number of
    matching user rows.  When the user ids are small enough, adaptive query
    execution turns it into a broadcast join at run time; otherwise it is a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    ids = users.select("user_id").filter(F.col("user_id").isNotNull())
    return facts.join(ids, on="user_id", how="left_semi").select(*facts.columns)


def with_slice(facts: DataFrame, time: str = "timestamp") -> DataFrame:
    """`facts` with `_slice`, the wall-clock slice of their time."""
    return facts.withColumn("_slice", slice_key(time, config.USER_SLICE_HOURS))


def known_slices(sliced: DataFrame, users: DataFrame) -> DataFrame:
    """The (user_id, _slice) pairs of `sliced` whose user is in `users`.

    Joining facts to these pairs instead of to the users spreads a very active
    user over many tasks: only one short row per slice meets the user's row.
    """
    return drop_orphans(sliced.select("user_id", "_slice").distinct(), users)


def known_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicated events of known users with their `_slice`, partitioned by user and slice."""
    sliced = with_slice(events.select(*EVENT_COLUMNS))
    first = _first_events(sliced.repartition("user_id", "_slice"), ["_slice"])
    return first.join(known_slices(sliced, users), ["user_id", "_slice"], "left_semi").select(first.columns)


def previous_timestamp(df: DataFrame, user: str = "user_id", ts: str = "timestamp",
                       tie: str = "event_id",
                       slice_hours: int = config.USER_SLICE_HOURS,
                       users: DataFrame | None = None) -> DataFrame:
    """Add `_prev_ts`: the timestamp of the user's previous row.

    Rows are ordered per user by ts ascending (NULL last), then `tie`.  A plain
    window over each user would put a very active user's whole history into
    one task.  Instead each user's history is cut into wall-clock slices: the
    previous row is found inside the slice, and the first row of a slice takes
    the last timestamp of the user's previous non-empty slice, which comes from
    a small per-slice summary.  Work per task is bounded by a slice, not by a
    user.  A `_slice` column already on `df` (as `slice_key(ts, slice_hours)`)
    is used as it is, so a caller that partitioned by it keeps that partitioning.

    With `users`, only rows of these users stay.  The summary is matched with them,
    so that the rows themselves need no shuffle by user.
    """
    sl = "_slice"
    if sl not in df.columns:
        df = df.withColumn(sl, slice_key(ts, slice_hours))
    within = Window.partitionBy(user, sl).orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
    df = (df.withColumn("_prev_in_slice", F.lag(ts).over(within))
            .withColumn("_first_in_slice", F.row_number().over(within) == 1))
    # The summary takes whole rows: it then needs the same columns as the rows
    # themselves, and Spark reads and shuffles them once for both.
    last = F.max(F.struct(ts, *[c for c in df.columns if c not in (user, sl, ts)
                                and not c.startswith("_")]))
    slices = df.groupBy(user, sl).agg(last[ts].alias("_slice_last"))
    if users is not None:
        slices = slices.join(users.select(F.col("user_id").alias(user)), user, "left_semi")
    by_user = Window.partitionBy(user).orderBy(sl)
    slices = slices.select(user, sl, F.lag("_slice_last").over(by_user).alias("_prev_slice_last"))
    df = df.join(slices, on=[user, sl], how="left" if users is None else "inner")
    prev = F.when(F.col("_first_in_slice"), F.col("_prev_slice_last")).otherwise(F.col("_prev_in_slice"))
    return df.withColumn("_prev_ts", prev).drop(sl, "_prev_in_slice", "_first_in_slice",
                                                "_prev_slice_last")


def clean_events(events: DataFrame, users_clean: DataFrame,
                 max_gap_seconds: int = config.MAX_EVENT_GAP_SECONDS) -> DataFrame:
    """Deduplicated events of known users with two never-NULL flags.

    Within a user, events are ordered by timestamp (NULL last) then event_id.
    is_out_of_order compares each timestamp with the previous one in that same
    order, so it never fires; it is kept for the table's consumers.
    is_delayed is true when the gap to the previous event is strictly more than
    `max_gap_seconds`, fractions of a second counting; a first event or a NULL
    timestamp on either side gives false.

    Events are shuffled once, by (user_id, wall-clock slice): the deduplication
    key holds the slice (a function of the timestamp, so the result is the same),
    and the previous-row window is keyed by it.  Events of unknown users go where
    each slice's summary meets the users.
    """
    sliced = with_slice(events.select(*EVENT_COLUMNS)).repartition("user_id", "_slice")
    return flag_events(_first_events(sliced, ["_slice"]), max_gap_seconds, users_clean)


def flag_events(events: DataFrame, max_gap_seconds: int = config.MAX_EVENT_GAP_SECONDS,
                users: DataFrame | None = None) -> DataFrame:
    """Deduplicated events with is_out_of_order and is_delayed, as `clean_events` defines them.

    With `users`, only events of these users stay.
    """
    ev = previous_timestamp(events, users=users)
    gap = F.expr(f"INTERVAL {int(max_gap_seconds)} SECONDS")
    return ev.select(
        *EVENT_COLUMNS,
        F.coalesce(F.col("timestamp") < F.col("_prev_ts"), F.lit(False)).alias("is_out_of_order"),
        F.coalesce(F.col("timestamp") > F.col("_prev_ts") + gap, F.lit(False)).alias("is_delayed"),
    )


def user_paths(events_clean: DataFrame, slice_hours: int = config.USER_SLICE_HOURS) -> DataFrame:
    """Per user, every event name in time order (NULL timestamps last, then event_id).

    Uses rows not flagged out of order.  Repeats and NULL names are kept.  The
    path is assembled in two steps: each wall-clock slice of a user is sorted
    in its own task, then the user's sorted slices are concatenated in order.
    """
    ev = events_clean.filter(~F.col("is_out_of_order"))
    step = F.struct(*nulls_last("timestamp", "event_id"), F.col("event_name").alias("name"))
    parts = (ev.withColumn("_slice", slice_key("timestamp", slice_hours))
               .groupBy("user_id", "_slice")
               .agg(F.array_sort(F.collect_list(step)).alias("_steps")))
    whole = parts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("_slice", "_steps"))).alias("_parts"))
    steps = F.flatten(F.transform("_parts", lambda p: F.transform(p["_steps"], lambda s: s["name"])))
    return whole.select("user_id", steps.alias("steps_taken"))


def skipped_step_flags(events_clean: DataFrame) -> DataFrame:
    """Per user: skipped_add_to_cart and skipped_product_view, never NULL.

    skipped_add_to_cart: has 'checkout' and no 'add_to_cart'.
    skipped_product_view: has 'add_to_cart' and no 'product_view'.
    A NULL event name makes "has no X" unknown, so such a user is not flagged
    for a missing X.  Computed with boolean aggregates, without building paths.
    """
    ev = events_clean.filter(~F.col("is_out_of_order"))

    def has(name):
        return F.bool_or(F.coalesce(F.col("event_name") == F.lit(name), F.lit(False)))

    f = ev.groupBy("user_id").agg(
        has("checkout").alias("_co"), has("add_to_cart").alias("_cart"),
        has("product_view").alias("_view"),
        F.bool_or(F.col("event_name").isNull()).alias("_null"),
    )
    return f.select(
        "user_id",
        (F.col("_co") & ~F.col("_cart") & ~F.col("_null")).alias("skipped_add_to_cart"),
        (F.col("_cart") & ~F.col("_view") & ~F.col("_null")).alias("skipped_product_view"),
    )


def flagged_skipped_funnel(events_clean: DataFrame) -> DataFrame:
    """Users with a skipped funnel step, with their path and both flags.

    Flags come from boolean aggregates first; paths are built only for the
    flagged users.  Order within the path is not considered.
    """
    flags = skipped_step_flags(events_clean).filter(
        F.col("skipped_add_to_cart") | F.col("skipped_product_view"))
    ev = events_clean.join(flags.select("user_id"), "user_id", "left_semi")
    return user_paths(ev).join(flags, "user_id").select(
        "user_id", "steps_taken", "skipped_add_to_cart", "skipped_product_view")


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One order per user, amount and wall-clock minute: the earliest, then smallest id.

    NULL equals NULL in the key; a NULL order_timestamp ranks last.
    payment_status is not in the key, so a failed attempt can hide a retry
    submitted in the same minute, and two orders 40 s apart in different
    minutes both stay.
    """
    keyed = orders.select(*ORDER_COLUMNS).withColumn("_minute", minute_key("order_timestamp"))
    best = keep_first(keyed, ["user_id", "order_amount", "_minute"],
                      ["order_timestamp", "order_id"])
    return best.select(*ORDER_COLUMNS)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with a known, positive amount."""
    return orders.filter(F.col("order_amount").isNotNull() & (F.col("order_amount") > 0))


def flag_anomalies(orders: DataFrame, threshold=config.ANOMALY_THRESHOLD) -> DataFrame:
    return orders.withColumn("is_anomalous", F.col("order_amount") > F.lit(threshold))


def clean_orders(orders: DataFrame, users_clean: DataFrame,
                 threshold=config.ANOMALY_THRESHOLD) -> DataFrame:
    """Valid orders of known users, one per user, amount and minute.

    is_anomalous marks amounts above `threshold` (5000.00 itself is not); such
    orders are kept.  Statuses other than 'success' and 'failed' are kept as
    they are.
    """
    o = drop_orphans(valid_orders(orders.select(*ORDER_COLUMNS)), users_clean)
    return flag_anomalies(dedupe_orders(o), threshold)
