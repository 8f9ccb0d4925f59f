import datetime as dt

from starforge.operators.merge import upsert
from starforge.operators.versions import change_feed, latest_per_key, state_as_of

SCHEMA = "id bigint, v string, ingestion_date date, _loaded_at timestamp_ntz, _input_file_name string"
D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def t(d, h=0):
    return dt.datetime.combine(d, dt.time(h))


def rows(spark):
    return spark.createDataFrame(
        [
            (1, "a", D1, t(D1), "f1"),
            (1, "a", D1, t(D1), "f1"),  # exact repeat
            (1, "b", D2, t(D2), "f2"),
            (1, "b", D2, t(D2, 5), "f2"),  # reload copy
            (2, None, D1, t(D1), "f1"),
            (2, None, D3, t(D3), "f3"),  # same values again
            (3, "c", D3, t(D3), "f3"),
        ],
        SCHEMA,
    )


def test_latest_per_key_keeps_last_load(spark):
    got = {r.id: (r.v, r._loaded_at) for r in latest_per_key(rows(spark)).collect()}
    assert got == {1: ("b", t(D2, 5)), 2: (None, t(D3)), 3: ("c", t(D3))}


def test_state_as_of_ignores_later_loads(spark):
    got = {r.id: r.v for r in state_as_of(rows(spark), D1).collect()}
    assert got == {1: "a", 2: None}


def test_change_feed_null_safe(spark):
    got = sorted((r.ingestion_date, r.id, r.change) for r in change_feed(rows(spark), "t").collect())
    assert got == [(D1, 1, "insert"), (D1, 2, "insert"), (D2, 1, "update"), (D3, 3, "insert")]


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id bigint, v string")
    source = spark.createDataFrame([(1, None), (3, "new")], "id bigint, v string")
    got = sorted(tuple(r) for r in upsert(target, source).collect())
    assert got == [(1, None), (2, "keep"), (3, "new")]
    assert sorted(tuple(r) for r in upsert(None, source).collect()) == [(1, None), (3, "new")]


def test_latest_per_key_scan_reads_only_used_columns(spark, data_root):
    path = f"{data_root}/sf0.001/shop_orders.parquet"
    df = latest_per_key(spark.read.parquet(path)).select("id", "status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    read = scan[scan.index("[") + 1 : scan.index("]")]
    assert sorted(c.split("#")[0] for c in read.split(",")) == ["_loaded_at", "id", "status"]


def test_latest_per_key_tie_break_is_deterministic(spark):
    # Made-up rows that break the copies promise: two different rows share id and load time.
    df = spark.createDataFrame([(1, "x", D1, t(D1), "f1"), (1, "y", D1, t(D1), "f1")], SCHEMA)
    for parts in (1, 2):
        got = latest_per_key(df.repartition(parts), tie_break=True).collect()
        assert [r.v for r in got] == ["y"]
