"""Line pricing and returns.

``price_lines`` attaches the catalogue price and computes the four amounts of a
line with exact decimal arithmetic; ``apply_returns`` picks each line's latest
usable return event and computes a pro-rata refund from the rounded net amount.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import as_count, money

PRICE_COLUMNS = ["unit_price", "gross_amount", "discount_amount", "net_amount"]
RETURN_COLUMNS = ["is_returned", "return_quantity", "refund_amount", "return_date"]


def line_amounts(base_price, price_factor, quantity, discount_pct) -> dict:
    """The four line amounts as decimal(18,2) columns.

    With b, f, q, p the base price, price factor, quantity and discount:
    unit = b*f, gross = b*f*q, discount = b*f*q*p, net = b*f*q*(1-p), each rounded
    once, half away from zero, from its own exact value. Operand types stay narrow
    (at most decimal(35,10)) so no intermediate product loses digits.
    """
    bf = base_price * price_factor
    bfq = bf * as_count(quantity)
    keep = (F.lit(1).cast("decimal(1,0)") - discount_pct).cast("decimal(6,4)")
    return {
        "unit_price": money(bf),
        "gross_amount": money(bfq),
        "discount_amount": money(bfq * discount_pct),
        "net_amount": money(bfq * keep),
    }


def price_lines(lines: DataFrame, products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Price every line from the catalogue; unknown products give null amounts.

    The catalogue side is projected to product_id, base_price and the ``carry``
    columns, so that Spark broadcasts it while it is below the session's limit and
    the hot product does not funnel into one shuffle partition. Lines are never dropped or
    repeated (product ids are unique). Output: the line columns, ``carry``, the amounts.
    """
    wanted = ["product_id", "base_price"] + [c for c in carry if c != "base_price"]
    joined = lines.join(products.select(*wanted), "product_id", "left")
    amounts = line_amounts(F.col("base_price"), F.col("price_factor"), F.col("quantity"), F.col("discount_pct"))
    out = joined.withColumns(amounts)
    return out.select(*lines.columns, *carry, *PRICE_COLUMNS)


def usable_return_events(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Return events whose line exists and whose units are 1..the line's quantity.

    Output columns: line_id, order_id, return_id, return_quantity, return_date,
    reported_at. Only (line_id, order_id, quantity) of the lines is shuffled.
    """
    qty = lines.select("line_id", "order_id", F.col("quantity").alias("_line_quantity"))
    ev = events.select("line_id", "return_id", "return_quantity", "return_date", "reported_at")
    return (
        ev.join(qty, "line_id", "inner")
        .where((F.col("return_quantity") >= 1) & (F.col("return_quantity") <= F.col("_line_quantity")))
        .drop("_line_quantity")
    )


def event_order_key(reported_at: str = "reported_at", return_id: str = "return_id") -> F.Column:
    """One exact decimal(38,0) that orders events by report time, then return_id.

    (micros since the epoch + 3e17) * 10**20 + (return_id + 2**63): both parts are
    shifted to be non-negative and the second fits in 20 digits, so comparing the
    key compares (reported_at, return_id) lexicographically. A single decimal key
    keeps the per-line pick a hash aggregate (a struct maximum would sort).
    """
    t = F.unix_micros(F.col(reported_at)).cast("decimal(38,0)") + F.lit(Decimal(3 * 10**17)).cast("decimal(38,0)")
    r = F.col(return_id).cast("decimal(38,0)") + F.lit(Decimal(2**63)).cast("decimal(38,0)")
    return (t * F.lit(Decimal(10**20)).cast("decimal(38,0)") + r).cast("decimal(38,0)")


def returns_by_order(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order_id, a map from line_id to the line's latest usable return event.

    The event reported last wins (ties: largest return_id); redelivered copies are
    identical, so taking the maximum counts each event once. Grouping by
    (order_id, line_id) reuses the join's partitioning on line_id; the per-order
    map then lets line tables pick up their returns in the same shuffle on
    order_id that brings them their order header (an order has at most a few
    lines, so each map is small).
    """
    key = event_order_key()
    picked = usable_return_events(events, lines).groupBy("order_id", "line_id").agg(
        F.max_by("return_quantity", key).alias("_units"),
        F.max_by("return_date", key).alias("_date"),
    )
    return picked.groupBy("order_id").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct("line_id", F.struct(F.col("_units").alias("units"), F.col("_date").alias("date")))
            )
        ).alias("_returns")
    )


def apply_chosen_returns(priced: DataFrame, chosen: DataFrame) -> DataFrame:
    """Apply one chosen event per line (line_id, _rq units, _rd date) to priced lines.

    A line with an event takes its units and date and refunds
    round(net * units / quantity, 2) from the rounded net (null when net is null);
    every other line gets false, 0, 0.00 and a null date.
    """
    return _with_return_columns(priced.join(chosen, "line_id", "left"))


def _with_return_columns(j: DataFrame) -> DataFrame:
    returned = F.col("_rq").isNotNull()
    refund = money(F.col("net_amount") * as_count(F.col("_rq")) / as_count(F.col("quantity")))
    return j.withColumns(
        {
            "is_returned": returned,
            "return_quantity": F.when(returned, F.col("_rq")).otherwise(F.lit(0)).cast("int"),
            "refund_amount": F.when(returned, refund).otherwise(F.lit(0).cast("decimal(18,2)")),
            "return_date": F.when(returned, F.col("_rd")),
        }
    ).drop("_rq", "_rd")


def attach_returns(lines: DataFrame, by_order: DataFrame) -> DataFrame:
    """Left-join ``returns_by_order`` to a line table on order_id; adds _rq and _rd."""
    j = lines.join(by_order, "order_id", "left")
    ev = F.element_at(F.col("_returns"), F.col("line_id"))
    return j.withColumns({"_rq": ev["units"], "_rd": ev["date"]}).drop("_returns")


def returns_by_line(events: DataFrame) -> DataFrame:
    """Per line_id, the latest event for each number of returned units, as an array ``_events``.

    Which events are usable depends on the line's quantity, so the latest one of
    every number of units is kept; redelivered copies and repeated reports collapse
    before they are gathered.
    """
    key = event_order_key()
    latest = (
        events.where(F.col("return_quantity") >= 1)
        .groupBy("line_id", "return_quantity")
        .agg(F.max(key).alias("key"), F.max_by("return_date", key).alias("date"))
    )
    event = F.struct("key", F.col("return_quantity").alias("units"), "date")
    return latest.groupBy("line_id").agg(F.collect_list(event).alias("_events"))


def newest_returns(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Add each line's latest usable event (``_rq`` units, ``_rd`` date); the lines are shuffled once, on line_id."""
    newest = F.array_max(F.filter("_events", lambda e: e["units"] <= F.col("quantity")))
    joined = lines.join(returns_by_line(events), "line_id", "left").withColumn("_event", newest)
    return joined.withColumns({"_rq": F.col("_event.units"), "_rd": F.col("_event.date")}).drop("_events", "_event")


def apply_returns(priced: DataFrame, events: DataFrame) -> DataFrame:
    """Add is_returned, return_quantity, refund_amount and return_date to priced lines.

    ``priced`` needs line_id, quantity and net_amount; each line takes its latest
    usable event. The lines are shuffled once, on line_id.
    """
    return _with_return_columns(newest_returns(priced, events))


def price_and_apply_returns(lines: DataFrame, products: DataFrame, events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``price_lines``, then ``apply_returns``, with the same result but less to shuffle.

    The events join the bare lines, before these get their amounts and the ``carry`` columns.
    """
    return _with_return_columns(price_lines(newest_returns(lines, events), products, carry))


def apply_returns_by_order(priced: DataFrame, events: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``apply_returns`` for lines that are joined or grouped by order afterwards.

    Lines (whose order_id is never null) meet their events through their order, so a
    later join or aggregate on order_id needs no further shuffle. ``lines`` (the
    unpriced lines, same rows) lets the usability check skip the catalogue join.
    """
    return _with_return_columns(attach_returns(priced, returns_by_order(events, lines if lines is not None else priced)))


def returned_lines(lines_with_returns: DataFrame) -> DataFrame:
    """The lines marked as returned."""
    return lines_with_returns.where(F.col("is_returned"))
