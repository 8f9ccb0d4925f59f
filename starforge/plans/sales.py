"""Sales jobs over the full fact: latest order lines joined with their latest order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import metrics
from starforge.operators.cleaning import clean_orders
from starforge.operators.sales import date_dimension as build_date_dimension
from starforge.operators.sales import sales_lines as join_sales_lines
from starforge.operators.versions import latest_per_key
from starforge.sources.shop import read_table

def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """SQL for numerator / denominator rounded half up to cents, in exact integer arithmetic."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    den = f"CAST(({denominator}) AS HUGEINT)"
    return (
        f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {den}) // (2 * {den})) AS DECIMAL(38,0)) * 0.01 "
        f"AS DECIMAL(38,2))"
    )


# Shared SQL: latest versions, parsed order times and the sales lines built from them.
SALES_LINES_CTE = r"""
latest_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
clean_orders AS (
  SELECT id, customer_id, status,
         CASE WHEN regexp_full_match(ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at
  FROM latest_orders
),
latest_items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
sales AS (
  SELECT o.id AS order_id, o.customer_id, o.ordered_at, o.status,
         i.product_id, i.quantity, i.price, i.quantity * i.price AS revenue
  FROM latest_items i JOIN clean_orders o ON i.order_id = o.id
)"""


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_sales_lines(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "order_items"))


def latest(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return latest_per_key(read_table(spark, source_dir, table))


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact rebuilt in full, with no watermark."""
    return sales_lines(spark, source_dir)


BUILD_FACT_SQL = f"WITH {SALES_LINES_CTE} SELECT order_id, customer_id, ordered_at, status, product_id, quantity, price FROM sales"


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar date with an order, keyed yyyymmdd."""
    return build_date_dimension(clean_orders(read_table(spark, source_dir, "shop_orders")))


DATE_DIMENSION_SQL = f"""WITH {SALES_LINES_CTE}
SELECT DISTINCT CAST(ordered_at AS DATE) AS calendar_date,
       CAST(strftime(CAST(ordered_at AS DATE), '%Y%m%d') AS INTEGER) AS date_key
FROM clean_orders"""


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_kpis(sales_lines(spark, source_dir))


SALES_KPIS_SQL = f"""WITH {SALES_LINES_CTE}
SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       {rounded_ratio_sql("sum(revenue)", "nullif(count(DISTINCT order_id), 0)")} AS average_order_value,
       CAST(sum(quantity) AS BIGINT) AS items_sold
FROM sales"""


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_revenue(sales_lines(spark, source_dir))


TOTAL_REVENUE_SQL = f"WITH {SALES_LINES_CTE} SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM sales"


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_orders(sales_lines(spark, source_dir))


TOTAL_ORDERS_SQL = f"WITH {SALES_LINES_CTE} SELECT count(DISTINCT order_id) AS total_orders FROM sales"


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.average_order_value(sales_lines(spark, source_dir))


AVERAGE_ORDER_VALUE_SQL = f"""WITH {SALES_LINES_CTE}
SELECT {rounded_ratio_sql("sum(revenue)", "nullif(count(DISTINCT order_id), 0)")} AS average_order_value
FROM sales"""


def items_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.items_sold(sales_lines(spark, source_dir))


ITEMS_SOLD_SQL = f"WITH {SALES_LINES_CTE} SELECT CAST(sum(quantity) AS BIGINT) AS items_sold FROM sales"


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month through the date dimension, oldest first."""
    orders = clean_orders(read_table(spark, source_dir, "shop_orders"))
    return metrics.revenue_by_month(sales_lines(spark, source_dir), build_date_dimension(orders))


REVENUE_BY_MONTH_SQL = f"""WITH {SALES_LINES_CTE}
SELECT CAST(date_trunc('month', CAST(ordered_at AS DATE)) AS DATE) AS month,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales WHERE ordered_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def sales_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_by_period(sales_lines(spark, source_dir))


SALES_BY_PERIOD_SQL = f"""WITH {SALES_LINES_CTE},
grains(grain) AS (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')),
dated AS (
  SELECT g.grain, CAST(date_trunc(g.grain, CAST(s.ordered_at AS DATE)) AS DATE) AS period_start, s.*
  FROM sales s, grains g WHERE s.ordered_at IS NOT NULL
)
SELECT grain, period_start, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
       {rounded_ratio_sql("sum(revenue)", "count(DISTINCT order_id)")} AS average_order_value
FROM dated GROUP BY grain, period_start"""


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product names with the highest revenue, by current product name."""
    return metrics.top_products(sales_lines(spark, source_dir), latest(spark, source_dir, "products"))


TOP_PRODUCTS_SQL = f"""WITH {SALES_LINES_CTE},
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
g AS (SELECT p.name AS product_name, sum(s.revenue) AS revenue FROM sales s JOIN p ON s.product_id = p.id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM g ORDER BY rank LIMIT 10"""


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest revenue, with their current name."""
    return metrics.top_customers(sales_lines(spark, source_dir), latest(spark, source_dir, "customers"))


TOP_CUSTOMERS_SQL = f"""WITH {SALES_LINES_CTE},
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
g AS (SELECT c.id AS customer_id, any_value(c.name) AS customer_name, sum(s.revenue) AS revenue
      FROM sales s JOIN c ON s.customer_id = c.id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM g ORDER BY rank LIMIT 10"""


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.revenue_by_category(
        sales_lines(spark, source_dir), latest(spark, source_dir, "products"), latest(spark, source_dir, "categories")
    )


REVENUE_BY_CATEGORY_SQL = f"""WITH {SALES_LINES_CTE},
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
c AS (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT p.category_id, any_value(c.name) AS category_name, CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT s.order_id) AS orders, CAST(sum(s.quantity) AS BIGINT) AS items
FROM sales s LEFT JOIN p ON s.product_id = p.id LEFT JOIN c ON p.category_id = c.id
GROUP BY p.category_id"""


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.revenue_by_state(
        sales_lines(spark, source_dir), latest(spark, source_dir, "shipments"), latest(spark, source_dir, "addresses")
    )


REVENUE_BY_STATE_SQL = rf"""WITH {SALES_LINES_CTE},
sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
pick AS (SELECT order_id, address_id FROM sh WHERE order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipped_at DESC NULLS LAST, id DESC) = 1),
a AS (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
st AS (SELECT pick.order_id, upper(regexp_replace(a.state, '^\s+|\s+$', '', 'g')) AS state
       FROM pick LEFT JOIN a ON pick.address_id = a.id)
SELECT st.state, CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.order_id) AS orders,
       CAST(sum(s.quantity) AS BIGINT) AS items
FROM sales s LEFT JOIN st ON s.order_id = st.order_id GROUP BY st.state"""


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.customer_lifetime_value(sales_lines(spark, source_dir))


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {SALES_LINES_CTE}
SELECT customer_id, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {rounded_ratio_sql("sum(revenue)", "count(DISTINCT order_id)")} AS average_order_value
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.customer_cohort_retention(clean_orders(read_table(spark, source_dir, "shop_orders")))


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {SALES_LINES_CTE},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
        FROM clean_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
       any_value(size.cohort_size) AS cohort_size, count(*) AS active_customers
FROM act JOIN coh USING (customer_id) JOIN size USING (cohort_month)
GROUP BY 1, 2"""


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.order_status_summary(latest(spark, source_dir, "shop_orders"), sales_lines(spark, source_dir))


ORDER_STATUS_SUMMARY_SQL = rf"""WITH {SALES_LINES_CTE},
per_order AS (SELECT order_id, sum(revenue) AS revenue FROM sales GROUP BY 1)
SELECT lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) AS status, count(*) AS orders,
       count(p.order_id) AS with_lines, CAST(sum(p.revenue) AS DECIMAL(38,2)) AS revenue
FROM latest_orders o LEFT JOIN per_order p ON p.order_id = o.id GROUP BY 1"""


def cart_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.cart_conversion(latest(spark, source_dir, "cart_items"), sales_lines(spark, source_dir))


CART_CONVERSION_SQL = f"""WITH {SALES_LINES_CTE},
cart AS (SELECT DISTINCT customer_id, product_id FROM (
           SELECT * FROM cart_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
         WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id FROM sales
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT c.product_id, count(*) AS carted_customers, count(b.product_id) AS converted_customers,
       CAST(count(b.product_id) AS DOUBLE) / count(*) AS conversion
FROM cart c LEFT JOIN bought b USING (customer_id, product_id) GROUP BY c.product_id"""


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.frequently_bought_together(sales_lines(spark, source_dir), min_orders=5)


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""WITH {SALES_LINES_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) / na.baskets AS confidence_ab,
       CAST(orders AS DOUBLE) / nb.baskets AS confidence_ba
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b"""


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.approx_distinct_customers_by_month(clean_orders(read_table(spark, source_dir, "shop_orders")))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.approx_order_value_quantiles(sales_lines(spark, source_dir))


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.approx_product_buyers(sales_lines(spark, source_dir))


def sales_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_star_view(
        sales_lines(spark, source_dir), latest(spark, source_dir, "products"), latest(spark, source_dir, "customers")
    )


SALES_STAR_VIEW_SQL = f"""WITH {SALES_LINES_CTE},
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT s.order_id, s.product_id, s.customer_id,
       CAST(strftime(CAST(s.ordered_at AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       s.quantity, s.price, CAST(s.revenue AS DECIMAL(21,2)) AS revenue, p.name AS product_name, p.category_id,
       c.name AS customer_name
FROM sales s LEFT JOIN p ON s.product_id = p.id LEFT JOIN c ON s.customer_id = c.id"""
