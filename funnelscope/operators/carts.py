"""Reminders for carts that are left without a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.keys import micros
from funnelscope.functions.running import Gather, running
from funnelscope.sources.store import written_once

WIDTH = config.USER_SLICE_HOURS * 3_600_000_000
CART_EVENTS = ("add_to_cart", "remove_from_cart", "payment")


def is_cart_event() -> Column:
    """Whether an event can change a cart's reminder."""
    return F.col("event_name").isin(*CART_EVENTS) & F.col("timestamp").isNotNull()


def cart_reminders(events: DataFrame, wait_hours: int = 24, long_history: int = 10_000) -> DataFrame:
    """(user_id, remind_at, products): each cart's reminder, also those that lie in the future.

    `events` are deduplicated.  A cart holds what a user adds up to and including
    the time of the next payment.  A reminder falls due `wait_hours` after an
    addition, if neither another addition nor a payment comes by then and the
    cart still holds a product that was not removed since it was last added.
    Each cart has one reminder at most, its first.

    Users with more than `long_history` cart events have them spread over many tasks,
    which moves each event several times; the others' events are shuffled once.
    """
    steps = written_once(events.where(is_cart_event()).select(
        "user_id", "event_name", "timestamp", "product_id", micros("timestamp").alias("_at")))
    busy = written_once(steps.groupBy("user_id").count().where(F.col("count") > long_history).select("user_id"))
    if busy.isEmpty():
        return _reminders(steps, wait_hours, None)
    others = steps.join(F.broadcast(busy), "user_id", "left_anti")
    return _reminders(others, wait_hours, None).unionByName(
        _reminders(written_once(steps.join(F.broadcast(busy), "user_id", "left_semi")), wait_hours, WIDTH))


def _reminders(steps: DataFrame, wait_hours: int, width: int | None) -> DataFrame:
    """The reminders of the users in `steps`, whose histories are cut into slices of `width`.

    An addition can only matter for the first quiet time after it: a product
    that is gone by then is gone at all later ones.  So every addition looks ahead
    once, and no cart is compared with all its events.
    """
    def at(name):
        return F.when(F.col("event_name") == name, F.col("timestamp"))

    wait = F.expr(f"INTERVAL {int(wait_hours)} HOURS")
    steps = running(steps, ["user_id"], "_at", width, backwards=True,
                    paid_at=Gather(at("payment"), "min"),
                    next_added_at=Gather(at("add_to_cart"), "min", same_place=False))
    steps = running(steps, ["user_id", "product_id"], "_at", width, backwards=True,
                    removed_at=Gather(at("remove_from_cart"), "min"))

    due = F.col("timestamp") + wait
    quiet = F.when((F.col("next_added_at").isNull() | (F.col("next_added_at") > due))
                   & (F.col("paid_at").isNull() | (F.col("paid_at") > due)), due)
    added = steps.where("event_name = 'add_to_cart'")
    added = running(added if width is None else written_once(added), ["user_id"], "_at", width, backwards=True,
                    remind_at=Gather(quiet, "min"))
    held = added.where("remind_at is not null and (paid_at is null or remind_at < paid_at) "
                       "and (removed_at is null or removed_at > remind_at)")
    reminders = held.groupBy("user_id", "paid_at", "remind_at").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))
    return reminders.groupBy("user_id", "paid_at").agg(
        F.min(F.struct("remind_at", "products")).alias("first")).select("user_id", "first.*")
