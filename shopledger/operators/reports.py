"""Order, customer, product and return reports over priced lines with returns.

Reports that need per-order or per-customer figures aggregate the line table
first (one partial aggregate per task, then one shuffle on the key) and only then
join the much smaller result to headers or shoppers. Grouped rankings rank the
aggregated rows, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import month_start
from shopledger.functions.money import exact_sum, ratio
from shopledger.operators.ranking import top_k_per_group


def per_order_amounts(lines_with_returns: DataFrame) -> DataFrame:
    """Per order_id: line count, net sum, refund sum and after-returns sum (null-skipping)."""
    return lines_with_returns.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_amount").alias("net_sum"),
        F.sum("refund_amount").alias("refund_sum"),
        F.sum(F.col("net_amount") - F.col("refund_amount")).alias("after_returns_sum"),
    )


def customer_order_summary(headers: DataFrame, lines_with_returns: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per non-null ordering customer: orders, lines, net, refunds, first and last dates."""
    per_order = per_order_amounts(lines_with_returns.select("order_id", "net_amount", "refund_amount"))
    orders = headers.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    per_customer = (
        orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("line_count"), F.lit(0)).cast("long").alias("line_count"),
            exact_sum(F.col("net_sum")).cast("decimal(28,2)").alias("net_revenue"),
            exact_sum(F.col("refund_sum")).cast("decimal(28,2)").alias("refunds"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    known = shoppers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id",
        "order_count",
        "line_count",
        "net_revenue",
        "refunds",
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("known_customer"), F.lit(False)).alias("known_customer"),
    )


def basket_size_histogram(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """How many orders have each number of lines (orders without lines count as 0)."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = headers.select("order_id").join(per_order, "order_id", "left")
    return sizes.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lines")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def top_products_per_category(lines_with_returns: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest net revenue after returns in each category."""
    per_product = lines_with_returns.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("net_amount") - F.col("refund_amount")).alias("net_after_returns"),
    )
    catalogue = products.select("product_id", "product_name", "category")
    known = per_product.join(catalogue, "product_id", "inner")
    ranked = top_k_per_group(
        known, k, ["category"], [F.desc_nulls_last("net_after_returns"), F.asc("product_id")]
    )
    return ranked.select(
        "category",
        "rank",
        "product_id",
        "product_name",
        "units",
        F.col("net_after_returns").cast("decimal(29,2)").alias("net_after_returns"),
    )


def top_customers_per_country(
    headers: DataFrame, lines_with_returns: DataFrame, shoppers: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` customers with the highest net revenue after returns per home country."""
    per_order = per_order_amounts(lines_with_returns.select("order_id", "net_amount", "refund_amount"))
    orders = headers.select("order_id", "customer_id")
    per_customer = (
        per_order.join(orders, "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("after_returns_sum").alias("net_after_returns"))
    )
    placed = per_customer.join(shoppers.select("customer_id", "country"), "customer_id", "inner")
    ranked = top_k_per_group(
        placed, k, ["country"], [F.desc_nulls_last("net_after_returns"), F.asc("customer_id")]
    )
    return ranked.select(
        "country",
        "rank",
        "customer_id",
        F.col("net_after_returns").cast("decimal(29,2)").alias("net_after_returns"),
    )


def category_share_by_country(margins: DataFrame) -> DataFrame:
    """Each category's share of revenue after returns within its shipping country."""
    g = margins.groupBy("shipping_country", "product_category").agg(
        exact_sum(F.col("revenue_after_returns")).cast("decimal(29,2)").alias("net_after_returns")
    )
    total = F.sum("net_after_returns").over(Window.partitionBy("shipping_country"))
    g = g.withColumn("country_total", total.cast("decimal(38,2)"))
    return g.withColumn("share", ratio(F.col("net_after_returns"), F.col("country_total")))


def daily_net_revenue_by_country(headers: DataFrame, lines_with_returns: DataFrame) -> DataFrame:
    """Per header order date and shipping country: net, refunds, orders and lines."""
    per_order = per_order_amounts(lines_with_returns.select("order_id", "net_amount", "refund_amount"))
    orders = headers.select("order_id", "order_date", "shipping_country")
    g = (
        per_order.join(orders, "order_id", "inner")
        .groupBy("order_date", "shipping_country")
        .agg(
            exact_sum(F.col("net_sum")).cast("decimal(28,2)").alias("net_revenue"),
            exact_sum(F.col("refund_sum")).cast("decimal(28,2)").alias("refunds"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("line_count").cast("long").alias("line_count"),
        )
    )
    return g.select(
        "order_date",
        "shipping_country",
        "net_revenue",
        "refunds",
        (F.col("net_revenue") - F.col("refunds")).cast("decimal(29,2)").alias("net_after_returns"),
        "order_count",
        "line_count",
    )


def running_daily_revenue_by_country(daily: DataFrame) -> DataFrame:
    """Daily revenue after returns per country with its running total over the dates.

    The window runs over the daily rows (one per date and country), not over lines.
    """
    w = Window.partitionBy("shipping_country").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "shipping_country",
        "order_date",
        F.col("net_after_returns").alias("daily"),
        F.sum("net_after_returns").over(w).cast("decimal(38,2)").alias("running_total"),
    )


def segment_revenue_summary(orders_with_totals: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per shopper segment: distinct customers, orders, net before returns, mean per order."""
    per_customer = (
        orders_with_totals.select("customer_id", "total_net")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_net").alias("_net"))
    )
    placed = per_customer.join(shoppers.select("customer_id", "segment"), "customer_id", "inner")
    g = placed.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").cast("long").alias("order_count"),
        exact_sum(F.col("_net")).cast("decimal(38,2)").alias("total_net"),
    )
    return g.withColumn("avg_order_net", ratio(F.col("total_net"), F.col("order_count")))


def repeat_purchase_rate_by_country(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per home country: buyers, buyers with two or more orders, and their share."""
    per_customer = headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    placed = per_customer.join(shoppers.select("customer_id", "country"), "customer_id", "inner")
    g = placed.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_orders") >= 2, F.lit(1))).alias("repeat_buyers"),
    )
    return g.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def customer_cohort_activity(headers: DataFrame) -> DataFrame:
    """Distinct active customers per first-order month cohort and months since it."""
    active = (
        headers.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    g = (
        active.join(firsts, "customer_id", "inner")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return g.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
    )


def monthly_category_revenue(lines_with_returns: DataFrame) -> DataFrame:
    """Units, net revenue and refunds per order month and catalogue category."""
    return lines_with_returns.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("return_quantity").cast("long").alias("units_returned"),
        exact_sum(F.col("net_amount")).cast("decimal(28,2)").alias("net_revenue"),
        exact_sum(F.col("refund_amount")).cast("decimal(28,2)").alias("refunds"),
        F.count(F.lit(1)).alias("line_count"),
    )


def return_rate_by_product(lines_with_returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per product_id of the lines: lines, returned lines, units, refunds and return rate."""
    g = lines_with_returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("is_returned"), F.lit(1))).alias("returned_line_count"),
        F.sum("return_quantity").cast("long").alias("units_returned"),
        exact_sum(F.col("refund_amount")).cast("decimal(28,2)").alias("refunds"),
    )
    names = products.select("product_id", "product_name")
    return g.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "line_count",
        "returned_line_count",
        "units_returned",
        "refunds",
        ratio(F.col("returned_line_count"), F.col("line_count")).alias("return_rate_lines"),
    )


def refunds_by_return_month(returned: DataFrame) -> DataFrame:
    """Returned lines, units and refunds per month of the return date."""
    return returned.groupBy(month_start("return_date").alias("month")).agg(
        F.count(F.lit(1)).alias("returned_lines"),
        F.sum("return_quantity").cast("long").alias("units_returned"),
        exact_sum(F.col("refund_amount")).cast("decimal(28,2)").alias("refunds"),
    )


def return_delay_distribution(returned: DataFrame) -> DataFrame:
    """Returned lines per whole days between the line's order date and its return date."""
    return (
        returned.where(F.col("return_date").isNotNull())
        .groupBy(F.datediff("return_date", "order_date").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("returned_lines"))
    )


def order_status_summary(orders_with_totals: DataFrame) -> DataFrame:
    """Orders, orders without lines, lines and net before returns per order status."""
    return orders_with_totals.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(F.col("line_count").isNull(), F.lit(1))).alias("orders_without_lines"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("long").alias("line_count"),
        exact_sum(F.col("total_net")).cast("decimal(38,2)").alias("total_net"),
    )


def approx_distinct_customers_by_country(headers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per shipping country."""
    return headers.groupBy("shipping_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_value_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``value`` per group (bounded sketch)."""
    v = F.col(value).cast("double")
    g = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(group, "orders", F.col("_q")[0].alias("median_net"), F.col("_q")[1].alias("p90_net"))



def normalised_reason(col: str = "reason") -> F.Column:
    """Return reason trimmed, inner white space collapsed, lower-cased; blank becomes null."""
    text = F.lower(F.regexp_replace(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+", " "))
    return F.when(text == F.lit(""), F.lit(None)).otherwise(text)


def return_reason_summary(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per normalised return reason: distinct events, usable events and their units.

    Redelivered copies count once; an event is usable when its line exists and its
    units are 1..the line's quantity (the events ``apply_returns`` may pick).
    """
    distinct = events.select(
        "return_id", "line_id", "return_quantity", normalised_reason().alias("reason")
    ).dropDuplicates(["return_id"])
    qty = lines.select("line_id", F.col("quantity").alias("_q"))
    j = distinct.join(qty, "line_id", "left")
    usable = F.col("_q").isNotNull() & (F.col("return_quantity") >= 1) & (F.col("return_quantity") <= F.col("_q"))
    return j.groupBy("reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(usable, 1)).alias("usable_events"),
        F.coalesce(F.sum(F.when(usable, F.col("return_quantity"))), F.lit(0)).cast("long").alias("usable_units"),
    )


def ticks_lateness_profile(ticks: DataFrame) -> DataFrame:
    """Per UTC arrival date: events by lateness band and each band's share of the day.

    Bands by received_at minus event_time: 'on_time' up to one minute,
    'minutes_late' up to one hour, 'hours_late' beyond.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    band = (
        F.when(lag <= F.lit(60_000_000), F.lit("on_time"))
        .when(lag <= F.lit(3_600_000_000), F.lit("minutes_late"))
        .otherwise(F.lit("hours_late"))
    )
    arrival_day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    arrival_date = F.date_add(F.lit("1970-01-01").cast("date"), arrival_day)
    g = ticks.groupBy(arrival_date.alias("arrival_date"), band.alias("band")).agg(F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("arrival_date"))
    return g.withColumn("share", ratio(F.col("events"), day_total))


def customer_value_deciles(headers: DataFrame, lines_with_returns: DataFrame, groups: int = 10) -> DataFrame:
    """Ordering customers in ``groups`` equal-count groups by net revenue after returns.

    Highest revenue first, ties by customer_id; a customer's group is
    ceil(position * groups / customers). Positions come from a distributed
    gap-free numbering, so no task sorts all customers. Each group reports its
    customers, revenue and share of all revenue.
    """
    from shopledger.operators.numbering import number_rows

    per_order = per_order_amounts(lines_with_returns.select("order_id", "net_amount", "refund_amount"))
    per_customer = (
        headers.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(exact_sum(F.col("after_returns_sum")).cast("decimal(29,2)").alias("net_after_returns"))
    )
    numbered = number_rows(per_customer, [F.desc("net_after_returns"), F.asc("customer_id")], "position")
    customers = max(numbered.count(), 1)
    grouped = numbered.withColumn("decile", F.ceil(F.col("position") * F.lit(groups) / F.lit(customers)).cast("int"))
    g = grouped.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum(F.col("net_after_returns")).cast("decimal(38,2)").alias("net_after_returns"),
    )
    # One row per group (at most ``groups`` rows), so the total is taken over a tiny table.
    share = ratio(F.col("net_after_returns"), F.sum("net_after_returns").over(Window.partitionBy(F.lit(0))))
    return g.withColumn("revenue_share", share)


def refund_lag_by_reason(events: DataFrame) -> DataFrame:
    """Distinct return events per normalised reason and whole days from return to report.

    ``lag_days`` is the UTC date of ``reported_at`` minus ``return_date`` (null when
    the return date is missing); redelivered copies count once.
    """
    day = F.floor(F.unix_micros("reported_at") / F.lit(86_400_000_000)).cast("int")
    reported_date = F.date_add(F.lit("1970-01-01").cast("date"), day)
    distinct = events.select(
        "return_id", normalised_reason().alias("reason"), F.datediff(reported_date, F.col("return_date")).alias("lag_days")
    ).dropDuplicates(["return_id"])
    return distinct.groupBy("reason", "lag_days").agg(F.count(F.lit(1)).alias("events"))



def shipping_mismatch_by_country(orders_with_totals: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per home country of known customers: orders, orders shipped elsewhere, their
    share of orders and their net value before returns.

    An order ships elsewhere when its shipping country, city, lat or lon differs
    from the customer's home value (two nulls equal). Orders of unknown customers
    are left out.
    """
    home = shoppers.select(
        "customer_id",
        F.col("country").alias("home_country"),
        F.col("city").alias("_hc"),
        F.col("lat").alias("_hla"),
        F.col("lon").alias("_hlo"),
    )
    j = orders_with_totals.select(
        "customer_id", "shipping_country", "shipping_city", "shipping_lat", "shipping_lon", "total_net"
    ).join(home, "customer_id", "inner")
    elsewhere = ~(
        F.col("shipping_country").eqNullSafe(F.col("home_country"))
        & F.col("shipping_city").eqNullSafe(F.col("_hc"))
        & F.col("shipping_lat").eqNullSafe(F.col("_hla"))
        & F.col("shipping_lon").eqNullSafe(F.col("_hlo"))
    )
    g = j.groupBy("home_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(elsewhere, 1)).alias("shipped_elsewhere"),
        exact_sum(F.when(elsewhere, F.col("total_net"))).cast("decimal(38,2)").alias("elsewhere_net"),
    )
    return g.withColumn("elsewhere_share", ratio(F.col("shipped_elsewhere"), F.col("orders")))


def late_return_reports_by_day(events: DataFrame, lines: DataFrame, days_late: int = 7) -> DataFrame:
    """Per UTC report day: distinct return events reported more than ``days_late`` days
    after their return date, how many of them are usable, and their units.

    Usable means the line exists and the units are 1..the line's quantity; these
    are the late reports that can still change a line's refund.
    """
    day = F.floor(F.unix_micros("reported_at") / F.lit(86_400_000_000)).cast("int")
    reported_date = F.date_add(F.lit("1970-01-01").cast("date"), day)
    distinct = events.select(
        "return_id", "line_id", "return_quantity", "return_date", reported_date.alias("report_date")
    ).dropDuplicates(["return_id"])
    late = distinct.where(F.datediff("report_date", "return_date") > F.lit(days_late))
    qty = lines.select("line_id", F.col("quantity").alias("_q"))
    j = late.join(qty, "line_id", "left")
    usable = F.col("_q").isNotNull() & (F.col("return_quantity") >= 1) & (F.col("return_quantity") <= F.col("_q"))
    return j.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count(F.when(usable, 1)).alias("usable_late_events"),
        F.coalesce(F.sum(F.when(usable, F.col("return_quantity"))), F.lit(0)).cast("long").alias("usable_units"),
    )
