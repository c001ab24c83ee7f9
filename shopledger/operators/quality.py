"""Data-quality reports and quarantines over the raw tables.

Each report is a handful of aggregates per table combined with ``unionByName``;
referential checks are anti-joins, so no table is ever collected or sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its lower-case name and row count (repeats counted)."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def _violations(check: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check"), "violations")


def referential_integrity_report(
    shoppers: DataFrame,
    products: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Seven counts of rows whose references point nowhere (0 when none)."""
    order_ids = headers.select("order_id")
    line_orders = lines.select("order_id")
    customer_ids = shoppers.select("customer_id")
    product_ids = products.select("product_id")
    checks = [
        _violations("lines_unknown_order", line_orders.join(order_ids, "order_id", "left_anti")),
        _violations(
            "lines_unknown_product", lines.select("product_id").join(product_ids, "product_id", "left_anti")
        ),
        _violations("orders_null_customer", headers.where(F.col("customer_id").isNull())),
        _violations(
            "orders_unknown_customer",
            headers.select("customer_id")
            .where(F.col("customer_id").isNotNull())
            .join(customer_ids, "customer_id", "left_anti"),
        ),
        _violations("orders_without_lines", order_ids.join(line_orders, "order_id", "left_anti")),
        _violations(
            "returns_unknown_line",
            events.select("line_id").join(lines.select("line_id"), "line_id", "left_anti"),
        ),
        _violations(
            "sales_unknown_customer",
            sales.select("customer_id")
            .where(F.col("customer_id").isNotNull())
            .join(customer_ids, "customer_id", "left_anti"),
        ),
    ]
    return _union(checks)


def key_profile(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct non-null keys, null keys, repeated keys and exact repeated rows.

    Only the key and a 64-bit hash of the whole row are shuffled, once. Rows are exact
    repeats if both are equal; two different rows with the same key share a hash with
    a chance of 1 in 2**64.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])  # the hash passes over nulls
    rows = df.select(F.col(key).alias("_key"), F.xxhash64(*df.columns, nulls).alias("_row")).repartition("_key")
    per_row = rows.groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_m"))
    per_key = per_row.groupBy("_key").agg(F.sum("_m").alias("_n"), F.sum(F.col("_m") - 1).alias("_extra"))
    summary = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.count("_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_extra"), F.lit(0)).alias("exact_repeats"),
    )
    return summary.select(
        F.lit(name).alias("table_name"),
        F.lit(key).alias("key_column"),
        *[F.col(c).cast("long").alias(c) for c in ("row_count", "distinct_keys", "null_keys", "repeated_keys", "exact_repeats")],
    )


def key_uniqueness_report(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``key_profile`` of each table on its identifying column."""
    return _union([key_profile(name, df, keys[name]) for name, df in tables.items()])


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, nulls and the null fraction.

    One aggregate pass per table computes every column's null count at once.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*aggs)
        pairs = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
        long = wide.select("row_count", F.posexplode(pairs).alias("_pos", "_c")).select(
            F.lit(name).alias("table_name"),
            F.col("_c.column_name").alias("column_name"),
            "row_count",
            F.col("_c.null_count").alias("null_count"),
        )
        frames.append(long)
    out = _union(frames)
    return out.withColumn(
        "null_fraction", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
    )


def clean_country_code(value) -> F.Column:
    """Surrounding white space removed and letters upper-cased (``NA`` stays ``NA``)."""
    return F.upper(F.regexp_replace(value, r"^\s+|\s+$", ""))


def is_clean_country_code(value) -> F.Column:
    """True for exactly two ASCII capital letters; null for a null value."""
    return F.when(value.isNull(), F.lit(None)).otherwise(
        (F.length(value) == 2) & value.rlike("^[A-Z][A-Z]$")
    )


def country_code_profile(shoppers: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct raw country values of shoppers and order shipping, with counts and cleaning."""
    raw = shoppers.select(F.lit("shoppers.country").alias("source"), F.col("country").alias("value")).unionByName(
        headers.select(
            F.lit("order_headers.shipping_country").alias("source"), F.col("shipping_country").alias("value")
        )
    )
    g = raw.groupBy("source", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return g.select(
        "source",
        "value",
        "row_count",
        is_clean_country_code(F.col("value")).alias("clean"),
        clean_country_code(F.col("value")).alias("cleaned"),
    )


def classify_return_events(events: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct return_id with status, reason and a date flag.

    Rejected with 'unknown_line' when no line matches, else 'bad_quantity' when the
    units are null, below 1 or above the line's quantity; otherwise accepted.
    ``date_flag`` is 'missing' or 'before_order' and never rejects. The event's own
    columns follow, its reason as ``return_reason``.
    """
    distinct = events.withColumnRenamed("reason", "return_reason").dropDuplicates(["return_id"])
    facts = lines.select("line_id", F.col("quantity").alias("_q"), F.col("order_date").alias("_od"), F.lit(True).alias("_found"))
    j = distinct.join(facts, "line_id", "left")
    rq = F.col("return_quantity")
    unknown = F.col("_found").isNull()
    bad = rq.isNull() | (rq < 1) | F.col("_q").isNull() | (rq > F.col("_q"))
    reason = F.when(unknown, F.lit("unknown_line")).when(bad, F.lit("bad_quantity"))
    date_flag = F.when(F.col("return_date").isNull(), F.lit("missing")).when(
        F.col("return_date") < F.col("_od"), F.lit("before_order")
    )
    return j.select(
        "return_id",
        "line_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        date_flag.alias("date_flag"),
        *[c for c in distinct.columns if c not in ("return_id", "line_id")],
    )


def invalid_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that cannot be priced, with the list of reasons in a fixed order."""
    p = products.select("product_id", "base_price", F.lit(True).alias("_found"))
    j = lines.select("line_id", "order_id", "product_id", "quantity", "discount_pct").join(p, "product_id", "left")
    q = F.col("quantity")
    found = F.col("_found").isNotNull()
    reasons = F.filter(
        F.array(
            F.when(q.isNull(), F.lit("null_quantity")),
            F.when(q <= 0, F.lit("non_positive_quantity")),
            F.when(F.col("discount_pct").isNull(), F.lit("null_discount")),
            F.when(~found, F.lit("unknown_product")),
            F.when(found & F.col("base_price").isNull(), F.lit("null_base_price")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        j.select("line_id", "order_id", "product_id", "quantity", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
