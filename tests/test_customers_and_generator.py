"""Customer groups against a brute-force union-find, episodes, and the synthetic generator."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from ticketlake.operators import customers
from ticketlake.schema import CURATED_SCHEMA
from ticketlake.sources import tables

UTC = timezone.utc
T0 = datetime(2024, 3, 1, tzinfo=UTC)


def ticket(cust, vin, created=T0, category="Other", tid=None, series="Model 01", year=2020):
    """A made-up ticket row for the tests."""
    return (tid or f"{cust}-{vin}-{created.isoformat()}", created, created, None, "P3", "Open", category, None,
            None, cust, vin, series, year, None, "DE")


def union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vehicle = {}
    for c, v in pairs:
        by_vehicle.setdefault(v, []).append(c)
    for cs in by_vehicle.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_vehicle_groups_follow_long_chains(spark):
    # A chain c00 - c01 - ... - c40 through shared vehicles, plus loners and
    # rows whose vehicle is incomplete.
    rows = [ticket(f"c{i:02d}", f"V{i:03d}") for i in range(41)]
    rows += [ticket(f"c{i + 1:02d}", f"V{i:03d}") for i in range(40)]
    rows += [ticket("z9", "V900"), ticket("z8", None), ticket(None, "V001")]
    rows += [ticket("c05", "V005")] * 3
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    got = {r.customer_id: (r.group_id, r.group_size) for r in customers.customer_vehicle_groups(df).collect()}
    pairs = [(r[9], r[10]) for r in rows if r[9] is not None and r[10] is not None]
    nodes = {r[9] for r in rows if r[9] is not None}
    assert got == union_find_groups(pairs, nodes)
    assert got["c40"] == ("c00", 41) and got["z8"] == ("z8", 1)


def test_vehicle_groups_match_brute_force_on_tables(spark, small_dir):
    df = tables.read_tickets(spark, small_dir)
    pdf = df.toPandas()
    ok = pdf.customer_id.notna() & pdf.vin_last6.notna() & pdf.model_series.notna() & pdf.model_year.notna()
    pairs = [(c, (v, s, int(y))) for c, v, s, y in pdf[ok][["customer_id", "vin_last6", "model_series",
                                                              "model_year"]].itertuples(index=False)]
    want = union_find_groups(pairs, set(pdf.customer_id.dropna()))
    got = {r.customer_id: (r.group_id, r.group_size) for r in customers.customer_vehicle_groups(df).collect()}
    assert got == want


def test_contact_episodes_split_on_quiet_gaps(spark):
    days = [0, 0, 3, 10, 17.0001, 40]
    rows = [ticket("c1", "V1", T0 + timedelta(days=d), tid=f"t{i}") for i, d in enumerate(days)]
    got = sorted((r.episode_no, r.tickets) for r in
                 customers.customer_contact_episodes(spark.createDataFrame(rows, CURATED_SCHEMA)).collect())
    assert got == [(1, 4), (2, 1), (3, 1)]
    rep = customers.repeat_contacts(spark.createDataFrame(rows, CURATED_SCHEMA)).first()
    assert (rep.tickets, rep.repeat_tickets) == (6, 4)


def test_repeat_and_episodes_match_brute_force_on_dense_customers(spark):
    import random
    rnd = random.Random(11)
    rows, stamps = [], {}
    for c in ("hot", "warm", "cold"):
        n = {"hot": 400, "warm": 60, "cold": 5}[c]
        for i in range(n):
            # Whole days, day boundaries and exact 7/30-day gaps are all likely.
            offset = timedelta(days=rnd.choice([0, 1, 7, 30, rnd.randint(0, 120)]),
                               seconds=rnd.choice([0, 0, 1, 86399, rnd.randint(0, 86399)]))
            t = T0 + offset
            rows.append(ticket(c, "V1", t, tid=f"{c}{i}"))
            stamps.setdefault(c, []).append(t)
    df = spark.createDataFrame(rows, CURATED_SCHEMA)

    def brute_repeat():
        total = 0
        for c, ts in stamps.items():
            for t in ts:
                total += any(t - timedelta(days=30) <= s < t for s in ts)
        return total

    assert customers.repeat_contacts(df).first().repeat_tickets == brute_repeat()

    want = set()
    for c, ts in stamps.items():
        ts = sorted(ts)
        ep, first, count, prev = 1, ts[0], 0, None
        for t in ts:
            if prev is not None and (t - prev) > timedelta(days=7):
                want.add((c, ep, first, prev, count))
                ep, first, count = ep + 1, t, 0
            count += 1
            prev = t
        want.add((c, ep, first, prev, count))
    got = {(r.customer_id, r.episode_no, r.first_created.replace(tzinfo=UTC), r.last_created.replace(tzinfo=UTC),
            r.tickets) for r in customers.customer_contact_episodes(df).collect()}
    assert got == want
