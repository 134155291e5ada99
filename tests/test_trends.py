"""Questions about time, each against a plain calculation over the collected rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalized
from feederflow.operators import history as hist
from feederflow.operators import serving
from feederflow.plans import jobs
from feederflow.sources.feeds import read_feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def histories(spark, folder, tmp_path_factory):
    """The three histories, stored once, and the load times."""
    h, times = jobs._histories_and_loads(read_feeds(spark, folder))
    root = tmp_path_factory.mktemp("histories")
    for entity, df in h.items():
        df.write.parquet(f"{root}/{entity}")
    return {e: spark.read.schema(df.schema).parquet(f"{root}/{e}") for e, df in h.items()}, times


def as_of(history, time):
    """The history as it stood after the load at ``time``."""
    ended = F.col("effective_to") <= F.lit(time)
    return history.where(F.col("effective_from") <= F.lit(time)).withColumn("is_current", F.coalesce(~ended, F.lit(True)))


def served(h, time):
    past = [as_of(h[e], time) for e in ("circuit", "installed_der", "planned_der")]
    return {"feeder": serving.feeder_summary(*past), "der_by_feeder": serving.der_by_feeder(*past[1:])}


def test_date_on_which_the_queue_fills_a_feeder(spark, folder, histories):
    h, times = histories
    queue = defaultdict(lambda: defaultdict(Decimal))
    for r in h["planned_der"].where("is_current").collect():
        if r["circuit_id"] is not None and r["planned_in_service_date"]:
            queue[r["source_utility"], r["circuit_id"]][r["planned_in_service_date"]] += Decimal(repr(r["nameplate_rating_mw"] or 0.0))
    want = []
    for r in h["circuit"].where("is_current and max_hosting_capacity_mw is not null").collect():
        total, first = Decimal(0), (None, None)
        for day, mw in sorted(queue[r["source_utility"], r["circuit_id"]].items()):
            total += mw
            queued = float(total.quantize(Decimal("0.001"), ROUND_HALF_UP))
            if first[0] is None and queued > r["max_hosting_capacity_mw"]:
                first = (day, queued)
        want.append((r["source_utility"], r["circuit_id"], r["max_hosting_capacity_mw"], *first))
    assert normalized(jobs.feeder_saturation_date(spark, folder).collect()) == normalized(want)
