"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one query over the raw tables registered as views under their
own names. The tests run them in DuckDB and compare with the Spark results. They
state results, not plans: pricing and refunds are computed in integer cents
(HUGEINT), where rounding half away from zero is exact by construction.
"""

from __future__ import annotations


def _rnd(x: str, d: str) -> str:
    """Integer ``x / d`` rounded half away from zero (``d > 0``)."""
    return f"(sign({x}) * ((2 * abs({x}) + ({d})) // (2 * ({d}))))"


def _cents_to_money(x: str, precision: int = 18) -> str:
    return f"(({x})::DECIMAL(38,0) * 0.01::DECIMAL(3,2))::DECIMAL({precision},2)"


_B = "(p.base_price * 100)::HUGEINT"
_F = "(l.price_factor * 10000)::HUGEINT"
_P = "(l.discount_pct * 10000)::HUGEINT"
_Q = "l.quantity::HUGEINT"

# Lines priced in cents: one row per order line, catalogue matched by product_id.
PRICED_LINES_CTE = f"""
priced AS (
  SELECT l.*, p.base_price, p.category AS product_category,
    {_cents_to_money(_rnd(f"{_B} * {_F}", "10000"))} AS unit_price,
    {_cents_to_money(_rnd(f"{_B} * {_F} * {_Q}", "10000"))} AS gross_amount,
    {_cents_to_money(_rnd(f"{_B} * {_F} * {_Q} * {_P}", "100000000"))} AS discount_amount,
    {_cents_to_money(_rnd(f"{_B} * {_F} * {_Q} * (10000 - {_P})", "100000000"))} AS net_amount,
    {_rnd(f"{_B} * {_F} * {_Q} * (10000 - {_P})", "100000000")} AS net_cents
  FROM order_lines l LEFT JOIN product_catalog p ON l.product_id = p.product_id
)"""

# Each line's latest usable return event.
PICKED_RETURN_CTE = """
picked AS (
  SELECT line_id, return_quantity, return_date FROM (
    SELECT e.line_id, e.return_quantity, e.return_date,
      row_number() OVER (PARTITION BY e.line_id ORDER BY e.reported_at DESC, e.return_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM line_returns) e JOIN order_lines l ON e.line_id = l.line_id
    WHERE e.return_quantity >= 1 AND e.return_quantity <= l.quantity
  ) WHERE rn = 1
)"""

_REFUND_CENTS = _rnd("pr.net_cents * k.return_quantity::HUGEINT", "pr.quantity::HUGEINT")

# Priced lines with the return columns applied.
RETURNS_CTE = f"""
{PRICED_LINES_CTE},
{PICKED_RETURN_CTE},
lines_r AS (
  SELECT pr.*,
    k.line_id IS NOT NULL AS is_returned,
    coalesce(k.return_quantity, 0)::INTEGER AS return_quantity,
    CASE WHEN k.line_id IS NULL THEN 0::DECIMAL(18,2)
         ELSE {_cents_to_money(_REFUND_CENTS)} END AS refund_amount,
    k.return_date AS return_date
  FROM priced pr LEFT JOIN picked k ON pr.line_id = k.line_id
)"""

MARGINS_CTE = f"""
{RETURNS_CTE},
margins AS (
  SELECT r.line_id, o.shipping_country, o.shipping_city, s.segment, r.product_category,
    r.net_amount, r.refund_amount, r.is_returned,
    (r.net_amount - r.refund_amount)::DECIMAL(19,2) AS revenue_after_returns,
    (r.base_price * r.quantity * 0.7)::DECIMAL(24,3) AS cost_estimate,
    ((r.net_amount - r.refund_amount) - r.base_price * r.quantity * 0.7)::DECIMAL(25,3) AS margin_estimate,
    CASE WHEN r.is_returned THEN 1 ELSE 0 END AS returned_int
  FROM lines_r r JOIN order_headers o ON r.order_id = o.order_id
  LEFT JOIN shoppers s ON r.customer_id = s.customer_id
)"""

ORDERS_WITH_TOTALS_CTE = f"""
{PRICED_LINES_CTE},
totals AS (
  SELECT order_id,
    coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS total_gross,
    coalesce(sum(discount_amount), 0)::DECIMAL(28,2) AS total_discount,
    coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS total_net,
    count(*) AS line_count
  FROM priced GROUP BY order_id
),
owt AS (
  SELECT h.order_id, h.customer_id, h.order_date, h.status, h.currency, h.shipping_country,
    h.shipping_city, h.shipping_lat, h.shipping_lon, t.total_gross, t.total_discount, t.total_net,
    t.line_count
  FROM order_headers h LEFT JOIN totals t ON h.order_id = t.order_id
)"""

# ---------------------------------------------------------------- sales feed

SALES_REPORT = """
SELECT c.country,
  coalesce(sum(s.price * s.quantity), 0)::DOUBLE AS total_revenue,
  avg(s.price * s.quantity) AS avg_order_value,
  count(*) AS order_count
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
WHERE c.country IS NOT NULL
GROUP BY c.country
ORDER BY total_revenue DESC
"""

REVENUE_BY_COUNTRY = """
SELECT c.country, sum(s.price * s.quantity) AS total_revenue
FROM sale_records s LEFT JOIN shoppers c ON s.customer_id = c.customer_id
WHERE s.price * s.quantity > 0
GROUP BY c.country
ORDER BY total_revenue DESC
"""

REVENUE_BY_CUSTOMER = """
SELECT s.customer_id, c.country, sum(s.price * s.quantity) AS total_revenue
FROM sale_records s LEFT JOIN shoppers c ON s.customer_id = c.customer_id
WHERE s.price * s.quantity > 0
GROUP BY s.customer_id, c.country
ORDER BY total_revenue DESC
"""

TOP_CUSTOMERS_BY_REVENUE = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST,
                                     country ASC NULLS LAST)::INTEGER AS rank,
    customer_id, country, total_revenue
  FROM ({REVENUE_BY_CUSTOMER})
) WHERE rank <= 10
"""

SALES_WITH_COUNTRY = """
SELECT s.order_id, s.customer_id, c.country, s.price, s.quantity, s.product,
  s.price * s.quantity AS revenue
FROM sale_records s LEFT JOIN shoppers c ON s.customer_id = c.customer_id
"""

VALIDATED_CUSTOMER_JOIN = """
SELECT s.order_id, s.customer_id, s.price, s.quantity, s.product, s.order_date,
  c.name, c.country, c.city, c.segment, c.lat, c.lon
FROM sale_records s LEFT JOIN shoppers c ON s.customer_id = c.customer_id
"""

POSITIVE_REVENUE_SALES = """
SELECT order_id, customer_id, price, quantity, product, order_date, price * quantity AS revenue
FROM sale_records WHERE price * quantity > 0
"""

MONTHLY_REVENUE_BY_COUNTRY = """
SELECT date_trunc('month', s.order_date)::DATE AS month, c.country,
  coalesce(sum(s.price * s.quantity), 0)::DOUBLE AS revenue, count(*) AS sale_count
FROM sale_records s LEFT JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""

DISTINCT_SALE_RECORDS = "SELECT DISTINCT * FROM sale_records"

# ---------------------------------------------------------------- lines and orders

LINE_PRICING = f"""
WITH {PRICED_LINES_CTE}
SELECT line_id, order_id, product_id, quantity, unit_price, gross_amount, discount_amount, net_amount
FROM priced
"""

APPLY_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT line_id, order_id, quantity, net_amount, is_returned, return_quantity, refund_amount, return_date
FROM lines_r
"""

RETURNED_LINES = f"""
WITH {RETURNS_CTE}
SELECT line_id, order_id, quantity, net_amount, is_returned, return_quantity, refund_amount, return_date
FROM lines_r WHERE is_returned
"""

LINES_WITH_ORDERS = """
SELECT l.line_id, l.order_id, l.customer_id, l.product_id, l.quantity, h.status, h.created_at,
  h.shipping_country, h.shipping_city
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
"""

LINE_PRODUCT_FIELDS = """
SELECT l.line_id, l.product_id, p.sku, p.product_name, p.category
FROM order_lines l LEFT JOIN product_catalog p ON l.product_id = p.product_id
"""

ORDER_TOTALS = f"""
WITH {PRICED_LINES_CTE}
SELECT order_id,
  coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS total_gross,
  coalesce(sum(discount_amount), 0)::DECIMAL(28,2) AS total_discount,
  coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS total_net,
  count(*) AS line_count
FROM priced GROUP BY order_id
"""

ORDERS_WITH_TOTALS = f"""
WITH {ORDERS_WITH_TOTALS_CTE}
SELECT * FROM owt
"""

ORDER_HOME_ADDRESS = """
SELECT h.order_id, h.customer_id, s.country AS home_country, s.city AS home_city,
  s.lat AS home_lat, s.lon AS home_lon,
  (h.shipping_country IS NOT DISTINCT FROM s.country AND h.shipping_city IS NOT DISTINCT FROM s.city
   AND h.shipping_lat IS NOT DISTINCT FROM s.lat AND h.shipping_lon IS NOT DISTINCT FROM s.lon) AS ships_home
FROM order_headers h LEFT JOIN shoppers s ON h.customer_id = s.customer_id
"""

LINE_HEADER_MISMATCHES = """
SELECT l.line_id, l.order_id, l.customer_id AS line_customer_id, h.customer_id AS order_customer_id,
  l.order_date AS line_order_date, h.order_date AS order_order_date,
  l.customer_id IS DISTINCT FROM h.customer_id AS customer_mismatch,
  l.order_date IS DISTINCT FROM h.order_date AS date_mismatch
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
WHERE l.customer_id IS DISTINCT FROM h.customer_id OR l.order_date IS DISTINCT FROM h.order_date
"""

# ---------------------------------------------------------------- margins

LINE_MARGINS = f"""
WITH {MARGINS_CTE}
SELECT line_id, shipping_country, shipping_city, segment, product_category, net_amount, refund_amount,
  revenue_after_returns, cost_estimate, margin_estimate, returned_int
FROM margins
"""

CITY_SEGMENT_METRICS = f"""
WITH {MARGINS_CTE},
g AS (
  SELECT shipping_country, shipping_city, segment,
    round(sum(net_amount), 2)::DOUBLE AS total_net,
    round(sum(refund_amount), 2)::DOUBLE AS total_refund,
    round(sum(revenue_after_returns), 2)::DOUBLE AS total_net_after_returns,
    round(sum(cost_estimate), 2)::DOUBLE AS total_cost_estimate,
    round(sum(margin_estimate), 2)::DOUBLE AS total_margin_estimate,
    count(*) AS line_count,
    sum(returned_int)::BIGINT AS returned_line_count
  FROM margins GROUP BY 1, 2, 3
)
SELECT *, round(returned_line_count::DOUBLE / line_count, 4) AS return_rate_lines,
  round(total_margin_estimate / nullif(total_net_after_returns, 0), 4) AS margin_pct_estimate
FROM g
ORDER BY total_net_after_returns DESC NULLS LAST
"""

CATEGORY_COUNTRY_METRICS = f"""
WITH {MARGINS_CTE}
SELECT shipping_country, product_category,
  sum(revenue_after_returns)::DOUBLE AS total_net_after_returns,
  sum(margin_estimate)::DOUBLE AS total_margin_estimate,
  count(*) AS line_count,
  sum(returned_int)::BIGINT AS returned_line_count,
  sum(returned_int)::DOUBLE / count(*) AS return_rate_lines
FROM margins GROUP BY 1, 2
ORDER BY total_net_after_returns DESC NULLS LAST
"""

TOP_CITY_SEGMENTS = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_net_after_returns DESC NULLS LAST,
      shipping_country ASC NULLS LAST, shipping_city ASC NULLS LAST, segment ASC NULLS LAST)::INTEGER AS rank,
    shipping_country, shipping_city, segment, total_net_after_returns, total_margin_estimate, line_count,
    return_rate_lines, margin_pct_estimate
  FROM ({CITY_SEGMENT_METRICS})
) WHERE rank <= 20
"""

TOP_CATEGORY_COUNTRIES = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_net_after_returns DESC NULLS LAST,
      shipping_country ASC NULLS LAST, product_category ASC NULLS LAST)::INTEGER AS rank,
    shipping_country, product_category, total_net_after_returns, total_margin_estimate, line_count,
    returned_line_count, return_rate_lines
  FROM ({CATEGORY_COUNTRY_METRICS})
) WHERE rank <= 20
"""


# ---------------------------------------------------------------- reports

CUSTOMER_ORDER_SUMMARY = f"""
WITH {RETURNS_CTE},
per_order AS (
  SELECT order_id, count(*) AS n, sum(net_amount) AS net, sum(refund_amount) AS refund
  FROM lines_r GROUP BY order_id
)
SELECT h.customer_id, count(*) AS order_count, coalesce(sum(po.n), 0)::BIGINT AS line_count,
  coalesce(sum(po.net), 0)::DECIMAL(28,2) AS net_revenue,
  coalesce(sum(po.refund), 0)::DECIMAL(28,2) AS refunds,
  min(h.order_date) AS first_order_date, max(h.order_date) AS last_order_date,
  bool_or(EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = h.customer_id)) AS known_customer
FROM order_headers h LEFT JOIN per_order po ON h.order_id = po.order_id
WHERE h.customer_id IS NOT NULL
GROUP BY h.customer_id
"""

BASKET_SIZE_HISTOGRAM = """
SELECT coalesce(n, 0)::BIGINT AS lines, count(*) AS order_count
FROM order_headers h LEFT JOIN (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id) c
  ON h.order_id = c.order_id
GROUP BY 1
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {RETURNS_CTE},
per_product AS (
  SELECT r.product_id, sum(r.quantity)::BIGINT AS units,
    sum(r.net_amount - r.refund_amount) AS net_after_returns
  FROM lines_r r GROUP BY r.product_id
),
ranked AS (
  SELECT p.category, pp.product_id, p.product_name, pp.units, pp.net_after_returns,
    row_number() OVER (PARTITION BY p.category ORDER BY pp.net_after_returns DESC NULLS LAST,
                       pp.product_id ASC) AS rank
  FROM per_product pp JOIN product_catalog p ON pp.product_id = p.product_id
)
SELECT category, rank::INTEGER AS rank, product_id, product_name, units,
  net_after_returns::DECIMAL(29,2) AS net_after_returns
FROM ranked WHERE rank <= 5
"""

TOP_CUSTOMERS_PER_COUNTRY = f"""
WITH {RETURNS_CTE},
per_customer AS (
  SELECT h.customer_id, sum(r.net_amount - r.refund_amount) AS net_after_returns
  FROM lines_r r JOIN order_headers h ON r.order_id = h.order_id
  GROUP BY h.customer_id
),
ranked AS (
  SELECT s.country, pc.customer_id, pc.net_after_returns,
    row_number() OVER (PARTITION BY s.country ORDER BY pc.net_after_returns DESC NULLS LAST,
                       pc.customer_id ASC) AS rank
  FROM per_customer pc JOIN shoppers s ON pc.customer_id = s.customer_id
)
SELECT country, rank::INTEGER AS rank, customer_id, net_after_returns::DECIMAL(29,2) AS net_after_returns
FROM ranked WHERE rank <= 3
"""

CATEGORY_SHARE_BY_COUNTRY = f"""
WITH {MARGINS_CTE},
g AS (
  SELECT shipping_country, product_category,
    coalesce(sum(revenue_after_returns), 0)::DECIMAL(29,2) AS net_after_returns
  FROM margins GROUP BY 1, 2
)
SELECT shipping_country, product_category, net_after_returns,
  (sum(net_after_returns) OVER (PARTITION BY shipping_country))::DECIMAL(38,2) AS country_total,
  net_after_returns::DOUBLE / nullif((sum(net_after_returns) OVER (PARTITION BY shipping_country))::DOUBLE, 0)
    AS share
FROM g
"""

DAILY_NET_REVENUE_BY_COUNTRY = f"""
WITH {RETURNS_CTE}
SELECT h.order_date, h.shipping_country,
  coalesce(sum(r.net_amount), 0)::DECIMAL(28,2) AS net_revenue,
  coalesce(sum(r.refund_amount), 0)::DECIMAL(28,2) AS refunds,
  (coalesce(sum(r.net_amount), 0) - coalesce(sum(r.refund_amount), 0))::DECIMAL(29,2) AS net_after_returns,
  count(DISTINCT r.order_id) AS order_count,
  count(*) AS line_count
FROM lines_r r JOIN order_headers h ON r.order_id = h.order_id
GROUP BY 1, 2
"""

RUNNING_DAILY_REVENUE_BY_COUNTRY = f"""
SELECT shipping_country, order_date, net_after_returns AS daily,
  (sum(net_after_returns) OVER (PARTITION BY shipping_country ORDER BY order_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2)
    AS running_total
FROM ({DAILY_NET_REVENUE_BY_COUNTRY})
"""

SEGMENT_REVENUE_SUMMARY = f"""
WITH {ORDERS_WITH_TOTALS_CTE}
SELECT s.segment, count(DISTINCT o.customer_id) AS customers, count(*) AS order_count,
  coalesce(sum(o.total_net), 0)::DECIMAL(38,2) AS total_net,
  coalesce(sum(o.total_net), 0)::DOUBLE / count(*) AS avg_order_net
FROM owt o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.segment
"""

REPEAT_PURCHASE_RATE_BY_COUNTRY = """
WITH per_customer AS (SELECT customer_id, count(*) AS n FROM order_headers GROUP BY customer_id)
SELECT s.country, count(*) AS buyers, count(*) FILTER (WHERE pc.n >= 2) AS repeat_buyers,
  (count(*) FILTER (WHERE pc.n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM per_customer pc JOIN shoppers s ON pc.customer_id = s.customer_id
GROUP BY s.country
"""

CUSTOMER_COHORT_ACTIVITY = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM order_headers WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
  ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INTEGER AS months_since,
  z.cohort_size, count(*) AS active_customers
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
JOIN sizes z ON z.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, z.cohort_size
"""

ORDER_VALUE_PERCENTILES = f"""
WITH {ORDERS_WITH_TOTALS_CTE}
SELECT shipping_country, count(*) AS orders,
  quantile_cont(total_net::DOUBLE, 0.5) AS median_net,
  quantile_cont(total_net::DOUBLE, 0.9) AS p90_net
FROM owt WHERE total_net IS NOT NULL
GROUP BY shipping_country
"""

MONTHLY_CATEGORY_REVENUE = f"""
WITH {RETURNS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, product_category AS category,
  sum(quantity)::BIGINT AS units, sum(return_quantity)::BIGINT AS units_returned,
  coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS net_revenue,
  coalesce(sum(refund_amount), 0)::DECIMAL(28,2) AS refunds,
  count(*) AS line_count
FROM lines_r GROUP BY 1, 2
"""

RETURN_RATE_BY_PRODUCT = f"""
WITH {RETURNS_CTE},
g AS (
  SELECT product_id, count(*) AS line_count, count(*) FILTER (WHERE is_returned) AS returned_line_count,
    sum(return_quantity)::BIGINT AS units_returned,
    coalesce(sum(refund_amount), 0)::DECIMAL(28,2) AS refunds
  FROM lines_r GROUP BY product_id
)
SELECT g.product_id, p.product_name, g.line_count, g.returned_line_count, g.units_returned, g.refunds,
  g.returned_line_count::DOUBLE / g.line_count AS return_rate_lines
FROM g LEFT JOIN product_catalog p ON g.product_id = p.product_id
"""

REFUNDS_BY_RETURN_MONTH = f"""
WITH {RETURNS_CTE}
SELECT date_trunc('month', return_date)::DATE AS month, count(*) AS returned_lines,
  sum(return_quantity)::BIGINT AS units_returned,
  coalesce(sum(refund_amount), 0)::DECIMAL(28,2) AS refunds
FROM lines_r WHERE is_returned GROUP BY 1
"""

RETURN_DELAY_DISTRIBUTION = f"""
WITH {RETURNS_CTE}
SELECT (return_date - order_date)::INTEGER AS delay_days, count(*) AS returned_lines
FROM lines_r WHERE is_returned AND return_date IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_SUMMARY = f"""
WITH {ORDERS_WITH_TOTALS_CTE}
SELECT status, count(*) AS order_count, count(*) FILTER (WHERE line_count IS NULL) AS orders_without_lines,
  coalesce(sum(line_count), 0)::BIGINT AS line_count,
  coalesce(sum(total_net), 0)::DECIMAL(38,2) AS total_net
FROM owt GROUP BY status
"""

# ---------------------------------------------------------------- data quality

TABLE_ROW_COUNTS = """
SELECT 'shoppers' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'line_returns', count(*) FROM line_returns
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
UNION ALL SELECT 'revenue_ticks', count(*) FROM revenue_ticks
"""

REFERENTIAL_INTEGRITY_REPORT = """
SELECT 'lines_unknown_order' AS "check", count(*) AS violations FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
UNION ALL SELECT 'lines_unknown_product', count(*) FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'orders_null_customer', count(*) FROM order_headers WHERE customer_id IS NULL
UNION ALL SELECT 'orders_unknown_customer', count(*) FROM order_headers h
  WHERE h.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = h.customer_id)
UNION ALL SELECT 'orders_without_lines', count(*) FROM order_headers h
  WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
UNION ALL SELECT 'returns_unknown_line', count(*) FROM line_returns r
  WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.line_id = r.line_id)
UNION ALL SELECT 'sales_unknown_customer', count(*) FROM sale_records s
  WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id)
"""


def _key_profile_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column,
  (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
  (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
    AS repeated_keys,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats
"""


KEY_UNIQUENESS_REPORT = "\nUNION ALL\n".join(
    _key_profile_sql(t, k)
    for t, k in [
        ("shoppers", "customer_id"),
        ("product_catalog", "product_id"),
        ("order_headers", "order_id"),
        ("order_lines", "line_id"),
        ("line_returns", "return_id"),
        ("sale_records", "order_id"),
        ("revenue_ticks", "event_id"),
    ]
)

COUNTRY_CODE_PROFILE = r"""
WITH raw AS (
  SELECT 'shoppers.country' AS source, country AS value FROM shoppers
  UNION ALL SELECT 'order_headers.shipping_country', shipping_country FROM order_headers
)
SELECT source, value, count(*) AS row_count,
  CASE WHEN value IS NULL THEN NULL ELSE regexp_full_match(value, '[A-Z][A-Z]') END AS clean,
  upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS cleaned
FROM raw GROUP BY source, value
"""

DISTINCT_RETURN_EVENTS = "SELECT DISTINCT * FROM line_returns"

LINE_NUMBERING = """
WITH renum AS (
  SELECT line_id, order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY line_number, line_id)::INTEGER AS line_number
  FROM order_lines
)
SELECT line_id, order_id, line_number, row_number() OVER (ORDER BY order_id, line_number) AS seq_id
FROM renum
"""


# ---------------------------------------------------------------- CSV round trips and jobs

SALE_RECORDS_CSV_ROUNDTRIP = "SELECT * FROM sale_records"

SALE_RECORDS_INFERRED_CSV = "SELECT * FROM sale_records"

JOB_SALES_REPORT = SALES_REPORT

JOB_MARGIN_METRICS = CITY_SEGMENT_METRICS

MERGE_RETURN_EVENTS = APPLY_RETURNS

JOB_REVENUE_RANKINGS = f"""
SELECT 'country' AS ranking,
  row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS LAST)::INTEGER AS rank,
  NULL::BIGINT AS customer_id, country, total_revenue
FROM ({REVENUE_BY_COUNTRY})
UNION ALL
SELECT 'customer', rank, customer_id, country, total_revenue FROM ({TOP_CUSTOMERS_BY_REVENUE})
"""

JOB_BATCH_ETL = f"""
SELECT 'sales_report' AS output_name, count(*) AS row_count FROM ({SALES_REPORT})
UNION ALL SELECT 'city_segment_metrics', count(*) FROM ({CITY_SEGMENT_METRICS})
UNION ALL SELECT 'category_country_metrics', count(*) FROM ({CATEGORY_COUNTRY_METRICS})
"""

EXPORT_TABLES_CSV = """
SELECT 'shoppers' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'line_returns', count(*) FROM line_returns
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
"""

JOB_BUILD_DATASET = f"""
SELECT 'customers_extended' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'products', count(*) FROM product_catalog
UNION ALL SELECT 'orders_header', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'returns', count(*) FROM ({RETURNED_LINES})
"""

GENERATE_PRODUCTS = """
SELECT row_number() OVER (ORDER BY sku ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
                                   base_price ASC NULLS LAST) AS product_id,
  sku, product_name, category, base_price
FROM (SELECT DISTINCT sku, product_name, category, base_price FROM product_catalog)
"""

QUARANTINE_RETURN_EVENTS = """
WITH e AS (SELECT DISTINCT return_id, line_id, return_quantity, return_date FROM line_returns)
SELECT e.return_id, e.line_id,
  CASE WHEN l.line_id IS NULL OR e.return_quantity IS NULL OR e.return_quantity < 1
            OR l.quantity IS NULL OR e.return_quantity > l.quantity THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN l.line_id IS NULL THEN 'unknown_line'
       WHEN e.return_quantity IS NULL OR e.return_quantity < 1 OR l.quantity IS NULL
            OR e.return_quantity > l.quantity THEN 'bad_quantity' END AS reason,
  CASE WHEN e.return_date IS NULL THEN 'missing' WHEN e.return_date < l.order_date THEN 'before_order' END
    AS date_flag
FROM e LEFT JOIN order_lines l ON e.line_id = l.line_id
"""

INVALID_ORDER_LINES = """
SELECT * FROM (
  SELECT l.line_id, l.order_id, l.product_id, l.quantity,
    list_filter([
      CASE WHEN l.quantity IS NULL THEN 'null_quantity' END,
      CASE WHEN l.quantity <= 0 THEN 'non_positive_quantity' END,
      CASE WHEN l.discount_pct IS NULL THEN 'null_discount' END,
      CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
      CASE WHEN p.product_id IS NOT NULL AND p.base_price IS NULL THEN 'null_base_price' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines l LEFT JOIN product_catalog p ON l.product_id = p.product_id
) WHERE len(reasons) > 0
"""


def _null_profile_sql() -> str:
    from shopledger.sources.schemas import RAW_TABLES

    parts = []
    for table, schema in RAW_TABLES.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count, "
                f"(count(*) FILTER (WHERE {field.name} IS NULL))::DOUBLE / count(*) AS null_fraction FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE = _null_profile_sql()

# ---------------------------------------------------------------- revenue events

# Events with the latest event time among strictly earlier arrivals.
TICKS_WITH_PRIOR_MAX_CTE = """
ticks_p AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_max
  FROM revenue_ticks
)"""

STREAM_WINDOW_SUMS = """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
  country, sum(value) AS value_sum, count(*) AS event_count
FROM revenue_ticks GROUP BY 1, 2, 3
"""

STREAM_LATE_ROWS = f"""
WITH {TICKS_WITH_PRIOR_MAX_CTE}
SELECT event_id, event_time, received_at, country, value FROM ticks_p
WHERE event_time < prior_max - INTERVAL 1 HOUR
"""

JOB_STREAM_TOTALS = f"""
WITH {TICKS_WITH_PRIOR_MAX_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
  country, sum(value) AS value_sum
FROM ticks_p WHERE prior_max IS NULL OR event_time >= prior_max - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
"""

JOB_STREAM_TOTALS_RESTART = JOB_STREAM_TOTALS

JOB_COMPACT_STREAM_TOTALS = JOB_STREAM_TOTALS

JOB_CORRECT_STREAM_TOTALS = f"""
WITH {TICKS_WITH_PRIOR_MAX_CTE},
e AS (
  SELECT event_id, country, value, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    coalesce(event_time < prior_max - INTERVAL 1 HOUR, false) AS late, count(*) AS copies
  FROM ticks_p GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country,
  sum(value * copies) FILTER (WHERE NOT late) AS live_sum, count(*) FILTER (WHERE late) AS late_events,
  coalesce(sum(copies - 1) FILTER (WHERE NOT late), 0)::BIGINT AS extra_copies, sum(value) AS true_sum
FROM e GROUP BY window_start, country HAVING bool_or(late) OR max(copies) > 1
"""

STREAM_CLOSED_WINDOW_TOTALS = f"""
SELECT * FROM ({JOB_STREAM_TOTALS})
WHERE window_end <= (SELECT max(event_time) FROM revenue_ticks) - INTERVAL 10 MINUTE
"""

STREAM_TOTALS_DEDUPLICATED = """
WITH d AS (SELECT DISTINCT * FROM revenue_ticks),
p AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_max
  FROM d
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
  country, sum(value) AS value_sum, count(*) AS event_count
FROM p WHERE prior_max IS NULL OR event_time >= prior_max - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
"""

STREAM_INGEST_TICKS = "SELECT * FROM revenue_ticks"


# ---------------------------------------------------------------- further reports

RETURN_REASON_SUMMARY = r"""
WITH e AS (
  SELECT DISTINCT return_id, line_id, return_quantity,
    nullif(lower(regexp_replace(regexp_replace(reason, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS reason
  FROM line_returns
)
SELECT e.reason, count(*) AS events,
  count(*) FILTER (WHERE l.line_id IS NOT NULL AND e.return_quantity >= 1 AND e.return_quantity <= l.quantity)
    AS usable_events,
  coalesce(sum(e.return_quantity) FILTER (WHERE l.line_id IS NOT NULL AND e.return_quantity >= 1
                                           AND e.return_quantity <= l.quantity), 0)::BIGINT AS usable_units
FROM e LEFT JOIN order_lines l ON e.line_id = l.line_id
GROUP BY e.reason
"""

TICKS_LATENESS_PROFILE = """
WITH b AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
    CASE WHEN epoch_us(received_at) - epoch_us(event_time) <= 60000000 THEN 'on_time'
         WHEN epoch_us(received_at) - epoch_us(event_time) <= 3600000000 THEN 'minutes_late'
         ELSE 'hours_late' END AS band
  FROM revenue_ticks
)
SELECT arrival_date, band, count(*) AS events,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
FROM b GROUP BY 1, 2
"""

CUSTOMER_VALUE_DECILES = f"""
WITH {RETURNS_CTE},
per_customer AS (
  SELECT h.customer_id, coalesce(sum(r.net_amount - r.refund_amount), 0)::DECIMAL(29,2) AS net_after_returns
  FROM order_headers h LEFT JOIN lines_r r ON h.order_id = r.order_id
  WHERE h.customer_id IS NOT NULL
  GROUP BY h.customer_id
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY net_after_returns DESC, customer_id ASC) AS pos,
    count(*) OVER () AS n
  FROM per_customer
),
g AS (
  SELECT ceil(pos * 10 / n)::INTEGER AS decile, count(*) AS customers,
    coalesce(sum(net_after_returns), 0)::DECIMAL(38,2) AS net_after_returns
  FROM numbered GROUP BY 1
)
SELECT decile, customers, net_after_returns,
  net_after_returns::DOUBLE / nullif(sum(net_after_returns) OVER ()::DOUBLE, 0) AS revenue_share
FROM g
"""


REFUND_LAG_BY_REASON = r"""
WITH e AS (
  SELECT DISTINCT return_id,
    nullif(lower(regexp_replace(regexp_replace(reason, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS reason,
    ((reported_at AT TIME ZONE 'UTC')::DATE - return_date)::INTEGER AS lag_days
  FROM line_returns
)
SELECT reason, lag_days, count(*) AS events FROM e GROUP BY 1, 2
"""

SHIPPING_MISMATCH_BY_COUNTRY = f"""
WITH {ORDERS_WITH_TOTALS_CTE},
j AS (
  SELECT s.country AS home_country, o.total_net,
    NOT (o.shipping_country IS NOT DISTINCT FROM s.country AND o.shipping_city IS NOT DISTINCT FROM s.city
         AND o.shipping_lat IS NOT DISTINCT FROM s.lat AND o.shipping_lon IS NOT DISTINCT FROM s.lon) AS elsewhere
  FROM owt o JOIN shoppers s ON o.customer_id = s.customer_id
)
SELECT home_country, count(*) AS orders, count(*) FILTER (WHERE elsewhere) AS shipped_elsewhere,
  coalesce(sum(total_net) FILTER (WHERE elsewhere), 0)::DECIMAL(38,2) AS elsewhere_net,
  (count(*) FILTER (WHERE elsewhere))::DOUBLE / count(*) AS elsewhere_share
FROM j GROUP BY home_country
"""


LATE_RETURN_REPORTS_BY_DAY = """
WITH e AS (
  SELECT DISTINCT return_id, line_id, return_quantity, return_date,
    (reported_at AT TIME ZONE 'UTC')::DATE AS report_date
  FROM line_returns
),
late AS (SELECT * FROM e WHERE report_date - return_date > 7)
SELECT late.report_date, count(*) AS late_events,
  count(*) FILTER (WHERE l.line_id IS NOT NULL AND late.return_quantity >= 1 AND late.return_quantity <= l.quantity)
    AS usable_late_events,
  coalesce(sum(late.return_quantity) FILTER (WHERE l.line_id IS NOT NULL AND late.return_quantity >= 1
                                              AND late.return_quantity <= l.quantity), 0)::BIGINT AS usable_units
FROM late LEFT JOIN order_lines l ON late.line_id = l.line_id
GROUP BY late.report_date
"""


PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity >= 1),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS orders FROM b),
p AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
),
r AS (
  SELECT p.*, n.orders AS companion_orders,
    row_number() OVER (PARTITION BY p.product_id ORDER BY shared DESC, n.orders, companion_id)::INTEGER AS rank
  FROM p JOIN n ON p.companion_id = n.product_id
)
SELECT r.product_id, r.rank, r.companion_id, r.shared AS shared_orders, r.shared / n.orders AS confidence,
  (r.shared / n.orders) / (r.companion_orders / t.orders) AS lift
FROM r JOIN n ON r.product_id = n.product_id, t WHERE r.rank <= 5
"""

CUSTOMER_ADDRESS_HISTORY = """
WITH o AS (
  SELECT customer_id, created_at, order_id, upper(trim(shipping_country)) AS country, trim(shipping_city) AS city
  FROM order_headers WHERE customer_id IS NOT NULL AND shipping_country IS NOT NULL AND shipping_city IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN (country, city) IS DISTINCT FROM lag((country, city)) OVER w THEN 1 ELSE 0 END AS moved
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, order_id)
),
n AS (SELECT *, sum(moved) OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS period FROM m),
p AS (SELECT customer_id, period, any_value(country) AS country, any_value(city) AS city, min(created_at) AS valid_from, count(*) AS order_count FROM n GROUP BY ALL)
SELECT customer_id, period::INTEGER AS period_number, country, city, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to, order_count
FROM p
"""

REFUND_CHANGE_BY_MERGE_DAY = f"""
WITH {PRICED_LINES_CTE},
e AS (
  SELECT DISTINCT return_id, line_id, return_quantity, reported_at, (reported_at AT TIME ZONE 'UTC')::DATE AS day
  FROM (SELECT * FROM line_returns UNION ALL SELECT * FROM return_corrections)
),
k AS (
  SELECT e.*, pr.net_cents, pr.quantity FROM e JOIN priced pr ON e.line_id = pr.line_id
  WHERE e.return_quantity >= 1 AND e.return_quantity <= pr.quantity
  QUALIFY row_number() OVER (PARTITION BY e.line_id, day ORDER BY reported_at DESC, return_id DESC) = 1
),
r AS (SELECT day, line_id, coalesce({_rnd("net_cents * return_quantity::HUGEINT", "quantity::HUGEINT")}, 0) AS refund FROM k),
c AS (SELECT day, refund - coalesce(lag(refund) OVER (PARTITION BY line_id ORDER BY day), 0) AS change FROM r)
SELECT d.day AS merge_day, count(*) FILTER (WHERE change <> 0) AS changed_lines,
  {_cents_to_money("coalesce(sum(change), 0)", 28)} AS refund_change
FROM (SELECT DISTINCT day FROM e) d LEFT JOIN c ON d.day = c.day GROUP BY d.day
"""


JOB_EXPORT_ORDER_DOCUMENTS = f"""
WITH {RETURNS_CTE},
l AS (
  SELECT r.order_id, sum(r.net_amount - r.refund_amount) AS rest,
    list({{'line_id': r.line_id, 'line_number': r.line_number, 'product_id': r.product_id, 'product_name': p.product_name,
           'quantity': r.quantity, 'net_amount': r.net_amount, 'refund_amount': r.refund_amount}}
         ORDER BY r.line_number, r.line_id) AS lines
  FROM lines_r r LEFT JOIN product_catalog p ON r.product_id = p.product_id GROUP BY r.order_id
)
SELECT o.order_id, o.customer_id, s.name AS customer_name, o.order_date, o.status,
  coalesce(l.rest, 0)::DECIMAL(28,2) AS net_after_returns, coalesce(l.lines, []) AS lines
FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN shoppers s ON o.customer_id = s.customer_id
"""

# Sums are kept in thousandths, the scale of the margin estimate.
JOB_REFRESH_MARGIN_REPORTS = f"""
WITH {PRICED_LINES_CTE},
e AS (
  SELECT DISTINCT return_id, line_id, return_quantity, reported_at, (reported_at AT TIME ZONE 'UTC')::DATE AS day
  FROM (SELECT * FROM line_returns UNION ALL SELECT * FROM return_corrections)
),
m AS (
  SELECT pr.line_id, pr.quantity, pr.net_cents, o.shipping_country, pr.product_category, pr.net_cents * 10 AS revenue,
    pr.net_cents * 10 - {_B} * {_Q.replace("l.", "pr.")} * 7 AS margin
  FROM priced pr JOIN order_headers o ON pr.order_id = o.order_id LEFT JOIN product_catalog p ON pr.product_id = p.product_id
),
k AS (
  SELECT e.day, m.line_id, m.shipping_country, m.product_category,
    {_rnd("m.net_cents * e.return_quantity::HUGEINT", "m.quantity::HUGEINT")} * 10 AS refund
  FROM e JOIN m ON e.line_id = m.line_id WHERE e.return_quantity >= 1 AND e.return_quantity <= m.quantity
  QUALIFY row_number() OVER (PARTITION BY e.line_id, e.day ORDER BY e.reported_at DESC, e.return_id DESC) = 1
),
c AS (
  SELECT *, refund - coalesce(lag(refund) OVER w, 0) AS change, (row_number() OVER w = 1)::INTEGER AS fresh
  FROM k WINDOW w AS (PARTITION BY line_id ORDER BY day)
),
d AS (
  SELECT day, shipping_country, product_category, coalesce(sum(change), 0) AS change, sum(fresh) AS fresh FROM c GROUP BY ALL
),
g AS (SELECT shipping_country, product_category, sum(revenue) AS revenue, sum(margin) AS margin, count(*) AS line_count FROM m GROUP BY ALL),
r AS (
  SELECT *, sum(change) OVER w AS refunded, sum(fresh) OVER w AS returned FROM d
  WINDOW w AS (PARTITION BY shipping_country, product_category ORDER BY day)
)
SELECT r.day AS merge_day, r.shipping_country, r.product_category, (g.revenue - r.refunded)::DOUBLE / 1000 AS total_net_after_returns,
  (g.margin - r.refunded)::DOUBLE / 1000 AS total_margin_estimate, g.line_count, r.returned::BIGINT AS returned_line_count,
  r.returned::DOUBLE / g.line_count AS return_rate_lines
FROM r JOIN g ON r.shipping_country IS NOT DISTINCT FROM g.shipping_country AND r.product_category IS NOT DISTINCT FROM g.product_category
WHERE r.change <> 0 OR r.fresh <> 0
"""


def by_query() -> dict[str, str]:
    """Reference SQL for each query name that has one (upper-case constant names)."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str) and not name.endswith("_CTE")
    }
