"""Dashboard metrics over the sales fact.

Every metric aggregates the fact first (Spark runs the partial aggregate map-side) and only
then joins the small per-key result to a dimension, so a best-selling product or a heavy
customer never concentrates raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import calendar_date, line_revenue, month_start, period_start, round_ratio
from starforge.lake import stored

MONEY = "decimal(38,2)"
GRAINS = ("day", "week", "month", "quarter", "year")


def _money_sum(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: total_revenue, total_orders, average_order_value, items_sold."""
    totals = fact.agg(
        F.sum(line_revenue()).alias("_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("_items"),
    )
    return totals.select(
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_ratio("_revenue", F.when(F.col("total_orders") > 0, F.col("total_orders"))).alias(
            "average_order_value"
        ),
        F.col("_items").cast("bigint").alias("items_sold"),
    )


def total_revenue(fact: DataFrame) -> DataFrame:
    return sales_kpis(fact).select("total_revenue")


def total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))


def average_order_value(fact: DataFrame) -> DataFrame:
    return sales_kpis(fact).select("average_order_value")


def items_sold(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("quantity").cast("bigint").alias("items_sold"))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order date, matched through the date dimension.

    Lines are summed per day before the join; the date dimension has one row per calendar
    day, a size bounded by the calendar rather than the data, so it is broadcast.
    """
    daily = (
        fact.where(F.col("ordered_at").isNotNull())
        .groupBy(calendar_date("ordered_at").alias("calendar_date"))
        .agg(F.sum(line_revenue()).alias("_revenue"))
    )
    dates = dim_date.where(F.col("calendar_date").isNotNull()).select("calendar_date")
    return (
        daily.join(F.broadcast(dates), "calendar_date")
        .groupBy(month_start("calendar_date").alias("month"))
        .agg(_money_sum("_revenue").alias("revenue"))
        .orderBy("month")
    )


def sales_by_period(fact: DataFrame, grains=GRAINS) -> DataFrame:
    """Revenue, orders, units and average order value per period for each grain.

    Each order has one order time, so lines are first summed per order; every order then
    yields one row per grain and a single aggregation covers all grains without a distinct.
    """
    per_order = (
        fact.where(F.col("ordered_at").isNotNull())
        .groupBy("order_id", calendar_date("ordered_at").alias("_day"))
        .agg(F.sum(line_revenue()).alias("_revenue"), F.sum("quantity").alias("_items"))
    )
    periods = F.array(
        *[F.struct(F.lit(g).alias("grain"), period_start("_day", g).alias("period_start")) for g in grains]
    )
    exploded = per_order.select(F.inline(periods), "_revenue", "_items")
    agg = exploded.groupBy("grain", "period_start").agg(
        F.sum("_revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").alias("_items"),
    )
    return agg.select(
        "grain",
        "period_start",
        F.col("_revenue").cast(MONEY).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("_items").cast("bigint").alias("items"),
        round_ratio("_revenue", "orders").alias("average_order_value"),
    )


def _rank_top(df: DataFrame, order, n: int) -> DataFrame:
    """The first n rows by `order`, numbered 1..n. The limit runs as a distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n product names with the most revenue, by each product's current name.

    `products` holds one current row per id. Namesakes merge; ties go by name, nulls last.
    """
    per_product = fact.groupBy("product_id").agg(F.sum(line_revenue()).alias("_revenue"))
    named = per_product.join(
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id"
    )
    per_name = named.groupBy("product_name").agg(_money_sum("_revenue").alias("revenue"))
    ranked = _rank_top(
        per_name, [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()], n
    )
    return ranked.select("rank", "product_name", "revenue")


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most revenue, with their current name; ties by id."""
    per_customer = fact.groupBy("customer_id").agg(_money_sum(line_revenue()).alias("revenue"))
    named = per_customer.join(
        customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")),
        "customer_id",
    )
    ranked = _rank_top(named, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], n)
    return ranked.select("rank", "customer_id", "customer_name", "revenue")


def revenue_by_category(fact: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per current product category, the null one included."""
    # Stored, so that the join can split the lines of a best-selling product over many tasks.
    category_of = stored(products.select(F.col("id").alias("product_id"), "category_id"), "product-categories")
    lines = fact.join(category_of, "product_id", "left")
    agg = lines.groupBy("category_id").agg(
        _money_sum(line_revenue()).alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("items"),
    )
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return agg.join(names, "category_id", "left").select(
        "category_id", "category_name", "revenue", "orders", "items"
    )


def order_states(shipments: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each order's delivery state: its latest-shipped shipment's address state, normalised."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("shipped_at").desc_nulls_last(), F.col("id").desc()
    )
    shipment = (
        shipments.where(F.col("order_id").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .where("_pick = 1")
        .select("order_id", "address_id")
    )
    from starforge.functions import normalize_state

    states = addresses.select(F.col("id").alias("address_id"), normalize_state("state").alias("state"))
    return shipment.join(states, "address_id", "left").select("order_id", "state")


def revenue_by_state(fact: DataFrame, shipments: DataFrame, addresses: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per delivery state, the null state included."""
    per_order = fact.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("_revenue"), F.sum("quantity").alias("_items")
    )
    located = per_order.join(order_states(shipments, addresses), "order_id", "left")
    return located.groupBy("state").agg(
        _money_sum("_revenue").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("_items").cast("bigint").alias("items"),
    )


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order time, orders, revenue and average order value."""
    per_order = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("ordered_at").alias("_at"), F.sum(line_revenue()).alias("_revenue")
    )
    agg = per_order.groupBy("customer_id").agg(
        F.min("_at").alias("first_order_at"),
        F.max("_at").alias("last_order_at"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("_revenue").alias("_revenue"),
    )
    return agg.select(
        "customer_id",
        "first_order_at",
        "last_order_at",
        "orders",
        F.col("_revenue").cast(MONEY).alias("revenue"),
        round_ratio("_revenue", "orders").alias("average_order_value"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month.

    Works on distinct (customer, month) activity, so a customer with a huge order history
    contributes one row per active month, not one per order.
    """
    activity = (
        orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .select("customer_id", month_start("ordered_at").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = activity.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    per_month = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers"
    )


def order_status_summary(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders, orders with lines and their revenue per normalised status (null is a group)."""
    from starforge.functions import normalize_status

    per_order = fact.groupBy("order_id").agg(F.sum(line_revenue()).alias("_revenue")).withColumn(
        "_has_lines", F.lit(True)
    )
    joined = orders.select(F.col("id").alias("order_id"), normalize_status("status").alias("status")).join(
        per_order, "order_id", "left"
    )
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("_has_lines").cast("bigint").alias("with_lines"),
        _money_sum("_revenue").alias("revenue"),
    )


def customer_product_pairs(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )


def cart_conversion(cart_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Per carted product: distinct customers carting it and how many of them bought it.

    Pairs are joined on (customer, product), so a popular product spreads over many keys.
    """
    carted = customer_product_pairs(cart_items)
    bought = customer_product_pairs(fact).withColumn("_bought", F.lit(True))
    joined = carted.join(bought, ["customer_id", "product_id"], "left")
    agg = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("carted_customers"),
        F.count("_bought").cast("bigint").alias("converted_customers"),
    )
    return agg.withColumn(
        "conversion", (F.col("converted_customers") / F.col("carted_customers")).cast("double")
    )


def frequently_bought_together(
    fact: DataFrame, min_orders: int = 5, products_per_group: int = 1000
) -> DataFrame:
    """Product pairs found together in at least `min_orders` baskets, with both confidences.

    A pair can only be frequent when both products are, so baskets are first reduced to
    frequent products (the a-priori rule). Pairs come from a self-join on the order id.
    A basket with more than `products_per_group` frequent products is split into
    ceil(n / products_per_group) groups: each product joins on the left in exactly one
    group (by hash) and on the right in all of them, so every pair is still formed once
    but one huge basket's pairs are made by many tasks instead of one. Pair counts are
    combined map-side before they are shuffled on the pair.
    """
    baskets = fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = stored(support.where(F.col("_baskets") >= min_orders), "frequent-products")
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    # Only oversized baskets get more than one group; they are few, so adaptive
    # execution can broadcast this side once its measured size allows.
    large = (
        kept.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > products_per_group)
        .select("order_id", F.ceil(F.col("_n") / F.lit(products_per_group)).cast("int").alias("_groups"))
    )
    grouped = kept.join(large, "order_id", "left").withColumn(
        "_groups", F.coalesce(F.col("_groups"), F.lit(1))
    )
    a = grouped.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("_groups")).cast("int").alias("_group"),
    )
    b = grouped.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"),
    )
    pairs = (
        a.join(b, ["order_id", "_group"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_na"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_nb"))
    return (
        pairs.join(sa, "product_a")
        .join(sb, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders",
            (F.col("orders") / F.col("_na")).cast("double").alias("confidence_ab"),
            (F.col("orders") / F.col("_nb")).cast("double").alias("confidence_ba"),
        )
    )


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (mergeable, map-side)."""
    return (
        orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_order_value_quantiles(
    fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of order value (sum of line revenue per order) with a GK sketch."""
    values = (
        fact.groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("value"))
        .where(F.col("value").isNotNull())
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = values.agg(
        F.percentile_approx(F.col("value").cast("double"), qs, accuracy).alias("_values")
    )
    return sketch.select(
        F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("value")))
    ).select(F.col("quantile").cast("double"), F.col("value").cast("double"))


def approx_product_buyers(fact: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct buying customers per product (nulls ignored), from sketches.

    A sketch of few customers lists them, so products with few buyers take little memory; 2 **
    `log_registers` registers keep the error of large ones under one percent.
    """
    return (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)), F.lit(0))
            .cast("double")
            .alias("buyers_estimate")
        )
    )


def sales_star_view(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sales line with its date key and current product and customer attributes.

    The date key is computed from the order date, which is exactly the key the date
    dimension holds for it; left joins on unique ids keep every line exactly once. Current products
    and customers are stored first, so that the joins can split a hot key over many tasks.
    """
    from starforge.functions import date_key

    p = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id"
    )
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    p, c = stored(p, "current-products"), stored(c, "current-customers")
    return (
        fact.join(p, "product_id", "left")
        .join(c, "customer_id", "left")
        .select(
            "order_id",
            "product_id",
            "customer_id",
            date_key(calendar_date("ordered_at")).alias("date_key"),
            "quantity",
            "price",
            line_revenue().alias("revenue"),
            "product_name",
            "category_id",
            "customer_name",
        )
    )


def sales_by_version(fact: DataFrame, versions: DataFrame, key: str = "product_id", slices: int = 16) -> DataFrame:
    """Orders, items and revenue of every version of a dimension, by the version in force at the order time.

    A version holds from its start_date until just before its end_date; a key's first version also covers
    all earlier time. Versions without sales have 0 orders and null sums. Lines without a time, or with an
    unknown key, belong to none.

    Lines are first added up per order. Orders of a key are then dealt over `slices` tasks, each of which
    gets the key's versions, so that a best-seller does not end up in one task.
    """
    per_order = (
        fact.where(F.col(key).isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy(key, "order_id", "ordered_at")
        .agg(F.sum("quantity").alias("items"), F.sum(line_revenue()).alias("revenue"))
    )
    first = F.col("start_date") == F.min("start_date").over(Window.partitionBy(key))
    periods = stored(versions.select(key, "start_date", "end_date", F.col("price").alias("list_price"), first.alias("_first")), "periods")
    dealt = periods.select(key, "start_date", "end_date", "_first", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    in_force = (F.col("_first") | (F.col("ordered_at") >= F.col("start_date"))) & (
        F.col("end_date").isNull() | (F.col("ordered_at") < F.col("end_date"))
    )
    sums = (
        per_order.withColumn("_slice", F.pmod(F.xxhash64("order_id"), F.lit(slices)).cast("int"))
        .join(dealt, [key, "_slice"])
        .where(in_force)
        .groupBy(key, "start_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    )
    return periods.join(sums, [key, "start_date"], "left").select(
        key, "start_date", "end_date", "list_price", F.coalesce("orders", F.lit(0)).alias("orders"), "items",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def person_sales(persons: DataFrame, customers: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per person with its ids, its surviving name and email, and its joint orders and revenue.

    `persons` maps every customer id to its person (customer_id, person_id), and `customers` holds one row
    per id (id, name, email, _loaded_at). Name and email each are the person's last loaded value that is not
    null, of the smallest id among equals. Sales are added up per customer and order before they meet the map.
    """
    newest = lambda c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("_loaded_at", -F.col("id"))))
    masters = customers.join(persons, F.col("id") == F.col("customer_id")).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customer_ids"), newest("name").alias("name"), newest("email").alias("email")
    )
    # An order has one customer, so the orders of a person's ids are different ones.
    orders = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(F.sum(line_revenue()).alias("revenue"))
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    sales = per_customer.join(persons, "customer_id").groupBy("person_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return masters.join(sales, "person_id", "left").select(
        "person_id", "customer_ids", "name", "email", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )
