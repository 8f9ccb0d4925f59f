"""Upserts bucket by bucket: the rows of a full rewrite, and only the touched buckets written."""

import datetime as dt

import pytest

from starforge.buckets import merge_into_buckets
from starforge.lake import new_lake, withdraw
from starforge.operators.merge import upsert
from starforge.operators.versions import latest_per_key
from starforge.plans.silver import refresh_silver_date

D = [dt.date(2026, 1, d) for d in range(1, 5)]
SCHEMA = "id long, name string"


def _batches(spark):
    rows = [[(i, f"v0-{i}") for i in range(50)], [(3, None), (100, "new")], [(3, "back"), (7, "seven")]]
    return [spark.createDataFrame(r, SCHEMA) for r in rows]


def _rows(df):
    return sorted((r.id, r.name) for r in df.collect())


@pytest.mark.parametrize("count", [1, 5, 64])
def test_rows_equal_a_full_rewrite_and_untouched_buckets_stay(spark, count):
    lake, whole = new_lake(spark, "buckets"), None
    for d, batch in zip(D, _batches(spark)):
        before = lake.newest(spark, "silver", "t")
        old = lake.read_buckets(spark, "silver", "t", before).folders if before else {}
        written = merge_into_buckets(spark, lake, "silver", "t", d, batch, count=count)
        whole = upsert(whole, batch)
        assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(whole)
        new = lake.read_buckets(spark, "silver", "t", d).folders
        assert {b for b in new if new[b] != old.get(b)} == set(written)
        assert before is None or len(written) <= 2
    # Merging the last batch again, or an empty one, changes no row; earlier states stay readable.
    merge_into_buckets(spark, lake, "silver", "t", D[2], _batches(spark)[2])
    assert merge_into_buckets(spark, lake, "silver", "t", D[3], _batches(spark)[0].limit(0)) == []
    assert lake.snapshot_dates(spark, "silver", "t") == D[:3]
    assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(whole)
    assert _rows(lake.read_snapshot(spark, "silver", "t", D[0])) == _rows(_batches(spark)[0])


def test_rows_of_a_new_table_are_shuffled_once(spark):
    lake, plans = new_lake(spark, "buckets"), []
    rows = spark.createDataFrame([(i % 50, f"v{i // 50}-{i}", i // 50) for i in range(150)], SCHEMA + ", _loaded_at int")

    def newest(df, keys=("id",)):
        out = latest_per_key(df, keys)
        plans.append((tuple(keys), out._jdf.queryExecution().executedPlan().toString().count("Exchange ")))
        return out

    written = merge_into_buckets(spark, lake, "silver", "t", D[0], newest(rows), versions=rows, newest=newest)
    assert plans[1:] == [(("_bucket", "id"), 1)] and len(written) == 8
    table = lake.read_newest(spark, "silver", "t")
    assert _rows(table) == [(i, f"v2-{i + 100}") for i in range(50)] and table.columns == rows.columns


def test_a_snapshot_in_one_piece_is_dealt_into_buckets(spark):
    lake, batches = new_lake(spark, "buckets"), _batches(spark)
    lake.write_snapshot(batches[0], "silver", "t", D[0])
    merge_into_buckets(spark, lake, "silver", "t", D[1], batches[1], count=100)
    assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(upsert(batches[0], batches[1]))


def test_a_stopped_or_withdrawn_run_is_not_read(spark, monkeypatch):
    lake, batches = new_lake(spark, "buckets"), _batches(spark)
    merge_into_buckets(spark, lake, "silver", "t", D[0], batches[0])
    with monkeypatch.context() as stopped:
        stopped.setattr(type(lake), "write_buckets", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            merge_into_buckets(spark, lake, "silver", "t", D[1], batches[1])
    assert lake.snapshot_dates(spark, "silver", "t") == D[:1]
    merge_into_buckets(spark, lake, "silver", "t", D[1], batches[1])
    assert lake.snapshot_dates(spark, "silver", "t") == D[:2]
    withdraw(spark, lake.snapshot_path("silver", "t", D[1]))
    assert lake.snapshot_dates(spark, "silver", "t") == D[:1]
    merge_into_buckets(spark, lake, "silver", "t", D[1], batches[2])
    assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(upsert(batches[0], batches[2]))


@pytest.mark.parametrize("waiting", [3, 100])
def test_small_batches_wait_beside_the_buckets(spark, waiting):
    lake, batches = new_lake(spark, "buckets"), _batches(spark)
    states, whole = [], None
    for d, batch in zip(D, batches):
        merge_into_buckets(spark, lake, "silver", "t", d, batch, count=5, waiting=waiting)
        whole = upsert(whole, batch)
        assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(whole)
        states.append(lake.read_buckets(spark, "silver", "t", d))
    # Two rows wait; with two more they are too many for a limit of three and move into their buckets.
    assert states[1].folders == states[0].folders and states[1].waiting_rows == 2
    assert (states[2].folders == states[0].folders) == (waiting == 100)
    # A large batch takes those that wait along; repeating it changes nothing, and earlier states stay.
    for _ in range(2):
        merge_into_buckets(spark, lake, "silver", "t", D[3], batches[0].limit(20), waiting=waiting if waiting == 3 else 10)
        assert lake.read_buckets(spark, "silver", "t", D[3]).waiting is None
        assert _rows(lake.read_newest(spark, "silver", "t")) == _rows(upsert(whole, batches[0].limit(20)))
    assert _rows(lake.read_snapshot(spark, "silver", "t", D[2])) == _rows(whole)


def test_a_silver_run_writes_the_rows_of_its_extract_only(spark):
    lake = new_lake(spark, "silver")
    first = [(i, f"name {i}", None, D[0], dt.datetime(2026, 1, 1)) for i in range(500)]
    second = [(i, "changed", None, D[1], dt.datetime(2026, 1, 2)) for i in range(0, 500, 50)]
    schema = "id long, name string, description string, ingestion_date date, _loaded_at timestamp_ntz"
    bronze = spark.createDataFrame(first + second, schema)
    for d in D[:2]:
        refresh_silver_date(spark, lake, lambda table: bronze, d, ("categories",))
    assert spark.read.option("recursiveFileLookup", True).parquet(lake.snapshot_path("silver", "categories", D[1])).count() == len(second)
    rows = lake.read_newest(spark, "silver", "categories")
    assert rows.count() == 500 and rows.where("name = 'changed'").count() == len(second)
