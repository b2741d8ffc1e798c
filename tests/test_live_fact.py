"""The live fact ends as the batch fact, whatever arrives first and wherever a run stops."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from compare import diff
from conftest import data_dir
from pluvia import jobs
from pluvia.streaming import live_fact


def _land(base, folder, seed):
    """All rows of the nine tables in shuffled pieces: a list of (table, piece)."""
    r = random.Random(seed)
    pieces = []
    for table in live_fact.TABLES:
        rows = pq.read_table(f"{base}/{table}.parquet")
        rows = rows.take(r.sample(range(len(rows)), len(rows)))
        os.makedirs(f"{folder}/{table}.parquet")
        cut = r.randint(0, len(rows))
        pieces += [(table, rows.slice(0, cut)), (table, rows.slice(cut))]
    r.shuffle(pieces)
    return pieces


@pytest.mark.parametrize("scale,seed", [("sf0.001", 1), ("odd", 2)])
def test_any_order_of_arrival_and_a_stop_in_between(spark, scratch, monkeypatch, scale, seed):
    base, landing, root = data_dir(scale), f"{scratch}/in", f"{scratch}/run"
    pieces = _land(base, landing, seed)
    for stop in (5, 11, len(pieces)):
        for i, (table, rows) in enumerate(pieces[:stop]):
            path = f"{landing}/{table}.parquet/{i}.parquet"
            if len(rows) and not os.path.exists(path):
                pq.write_table(rows, path)
        if stop == 11:
            # The run dies after it has written some versions, and is started again.
            whole = live_fact.revise

            def dies(*args):
                whole(*args)
                raise RuntimeError("stopped")

            monkeypatch.setattr(live_fact, "revise", dies)
            with pytest.raises(Exception):
                jobs.live_order_fact(spark, landing, root)
            monkeypatch.setattr(live_fact, "revise", whole)
        got = jobs.live_order_fact(spark, landing, root)
    want = jobs.order_fact_build(spark, base)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.count() == want.count() > 0
    assert diff(got.toPandas(), want.toPandas()) is None


def test_only_touched_orders_are_written_again(spark, scratch):
    base, landing, root = data_dir("sf0.001"), f"{scratch}/in", f"{scratch}/run"
    for table in live_fact.TABLES:
        spark.read.parquet(f"{base}/{table}.parquet").write.parquet(f"{landing}/{table}.parquet")
    before = jobs.live_order_fact(spark, landing, root).orderBy("order_id").first()
    # A made-up late payment for one order.
    late = spark.createDataFrame([(before.order_id, 99, "voucher", 1, 5.0)], spark.read.parquet(f"{base}/order_payments.parquet").schema)
    late.write.mode("append").parquet(f"{landing}/order_payments.parquet")
    after = jobs.live_order_fact(spark, landing, root)
    assert after.where(after.order_id == before.order_id).first().total_payment == pytest.approx((before.total_payment or 0) + 5)
    versions = spark.read.parquet(f"{root}/fact/sink").groupBy("version.batch").count().orderBy("batch").collect()
    assert [r["count"] for r in versions][1:] == [1]
