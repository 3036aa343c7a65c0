"""The one-job replay equals a plain run-by-run model of the sync rules, on random feeds."""

import datetime as dt
import decimal
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeline.plans.loads import ORDERS, apply_runs

BASE = dt.datetime(2024, 1, 1)

row = st.tuples(st.integers(1, 2),          # tenant
                st.integers(1, 4),          # order id
                st.integers(1, 4),          # run
                st.integers(0, 5),          # updated_at, in days (ties on purpose)
                st.integers(1, 2),          # page_no
                st.integers(0, 3),          # position
                st.integers(0, 999))        # total_price, marks the version


def model(rows):
    """Apply runs one at a time: Full on run 1, then bookmark-filtered newest-wins upserts."""
    state, mark = {}, {}
    for run in sorted({r[2] for r in rows}):
        for tenant in sorted({r[0] for r in rows if r[2] == run}):
            batch = [r for r in rows if r[2] == run and r[0] == tenant]
            if run == 1:
                first = {}
                for r in sorted(batch, key=lambda r: (r[4], r[5])):
                    first.setdefault(r[1], r)
                state = {k: v for k, v in state.items() if k[0] != tenant}
                state.update({(tenant, i): r for i, r in first.items()})
                mark[tenant] = max(r[3] for r in batch)
                continue
            b = mark.get(tenant)
            kept = [r for r in batch if b is None or r[3] >= b]
            newest = {}
            for r in sorted(kept, key=lambda r: (r[3], r[4], r[5]), reverse=True):
                newest.setdefault(r[1], r)
            state.update({(tenant, i): r for i, r in newest.items()})
            if kept:
                top = max(r[3] for r in kept)
                mark[tenant] = top if b is None else max(b, top)
    return {k: (v[3], v[6]) for k, v in state.items()}


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=14))
def test_replay_matches_model(spark, rows):
    # Exact duplicates differ only by arrival; make arrival unique per run like a real feed.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[2], r[4], r[5]) not in seen:
            seen.add((r[0], r[2], r[4], r[5]))
            unique.append(r)
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001",
                                             "order_feed.parquet")).schema
    records = []
    for t, i, run, day, page, pos, price in unique:
        rec = {f.name: None for f in schema.fields}
        rec.update(users_stores_id=t, id=i, run_id=run, page_no=page, position=pos,
                   updated_at=BASE + dt.timedelta(days=day), total_price=decimal.Decimal(price),
                   fetched_at=BASE + dt.timedelta(days=30 * run), line_items=[])
        records.append(rec)
    df = spark.createDataFrame(records, schema)
    got = {(r.users_stores_id, r.id): ((r.updated_at - BASE).days, int(r.total_price))
           for r in apply_runs(ORDERS, df, full_runs=[1]).table.collect()}
    assert got == model(unique)
