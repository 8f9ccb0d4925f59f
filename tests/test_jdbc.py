"""The JDBC helpers that need no database: quoting, catalog SQL, range planning, publish options."""

from starforge.sources import jdbc


def test_quoting_doubles_embedded_quotes():
    assert jdbc.quote_identifier("order") == '"order"'
    assert jdbc.quote_identifier('we"ird') == '"we""ird"'
    assert jdbc.qualified_name("shop_orders", "public") == '"public"."shop_orders"'
    assert jdbc.qualified_name("shop_orders") == '"shop_orders"'


def test_catalog_query_keeps_base_tables_of_one_schema():
    sql = jdbc.base_tables_query("pub'lic")
    assert "table_type = 'BASE TABLE'" in sql
    assert "table_schema = 'pub''lic'" in sql


def test_key_ranges():
    assert jdbc.key_ranges(None, None, 0) == 1
    assert jdbc.key_ranges(1, 10, 0) == 1
    assert jdbc.key_ranges(1, 10_000, 10_000, rows_per_partition=1_000) == 10
    assert jdbc.key_ranges(1, 3, 10_000, rows_per_partition=1_000) == 3
    assert jdbc.key_ranges(1, 10**12, 10**12, rows_per_partition=1_000) == jdbc.MAX_CONNECTIONS


def test_publish_options_fill_timeouts_and_keep_callers():
    opts = jdbc.publish_options({"user": "u", "socketTimeout": "5"})
    assert opts["connectTimeout"] == "60" and opts["loginTimeout"] == "60"
    assert opts["socketTimeout"] == "5" and opts["user"] == "u"
    assert int(opts["numPartitions"]) <= jdbc.MAX_CONNECTIONS


def test_current_rows(spark):
    dim = spark.createDataFrame([(1, True), (1, False), (2, None)], "id long, is_current boolean")
    assert [r.id for r in jdbc.current_rows(dim).collect()] == [1]
    fact = spark.createDataFrame([(1,), (2,)], "id long")
    assert jdbc.current_rows(fact).count() == 2
