"""Random multisets of rows folded by Spark and by a plain Python version of the rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from landing_builder import row, snapshots
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse

KEYS = [("A", "CDT"), ("A", "ETF"), ("B", "CDT"), (None, None)]
AMOUNTS = [1.0, 2.0, 3.0]


def random_snapshot(rnd):
    out = []
    for _ in range(rnd.randint(0, 9)):
        cust, prod = rnd.choice(KEYS)
        out.append(row(id_cliente=cust, product=prod, amount=rnd.choice(AMOUNTS), description=rnd.choice(["x", None])))
    return out


def content(r):
    return (r["id_cliente"], r["product"], round(r["amount"], 2), r["description"])


def key(r):
    return (r["id_cliente"], r["product"])


def brute_force(snaps):
    """Counts of the six outcomes per snapshot, by the matching rules on multisets."""
    out = []
    prev = []
    for snap in snaps:
        a, b = Counter(map(content, snap)), Counter(map(content, prev))
        same = sum(min(a[c], b[c]) for c in a)
        left_in, left_cur = defaultdict(int), defaultdict(int)
        for c in set(a) | set(b):
            k = (c[0], c[1])
            left_in[k] += max(a[c] - b[c], 0)
            left_cur[k] += max(b[c] - a[c], 0)
        res = [same, 0, 0, 0, 0, 0]
        for k in set(left_in) | set(left_cur):
            i, c = left_in[k], left_cur[k]
            if i == 1 and c == 1:
                res[1] += 1
            elif c == 0:
                res[2] += i
            elif i == 0:
                res[3] += c
            else:
                res[4] += i
                res[5] += c
        out.append(tuple(res))
        prev = snap
    return out


def test_random_folds_match_brute_force(spark, scratch):
    rnd = random.Random(7)
    snaps = [random_snapshot(rnd) for _ in range(5)]
    wh = Warehouse(spark, scratch)
    summary = ingest.incremental_ingest(spark, snapshots(spark, *snaps), wh).orderBy("snapshot_id").collect()
    got = [(r.unchanged, r.corrected, r.new, r.deleted, r.new_ambiguous, r.deleted_ambiguous) for r in summary]
    assert got == brute_force(snaps)
    h = ingest.history_of(wh)
    ids = sorted(r.entity_id for r in h.select("entity_id").distinct().collect())
    assert ids == list(range(1, len(ids) + 1))
    current = Counter(
        (r.customer_id, r.product, float(r.amount), r.description) for r in h.where("is_current").collect()
    )
    assert current == Counter(content(r) for r in snaps[-1])
