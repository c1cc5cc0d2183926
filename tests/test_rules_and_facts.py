"""Business rules and the funnel snapshot against brute-force definitions."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools

from pyspark.sql import functions as F

from quoteflow.operators import facts, rules

D = decimal.Decimal
QUOTE = (
    "id bigint, created_at timestamp_ntz, branch_id smallint, seller_id bigint, "
    "channel_id smallint, partner_id bigint, notes string, gross_total decimal(14,2), "
    "net_total decimal(14,2), type_id smallint, cancelled_at timestamp_ntz, stage_id smallint"
)
TRAIL = "id bigint, quote_id bigint, stage_id smallint, entered_at timestamp_ntz"


def _ts(day, hour=12):
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=day, hours=hour)


def _quotes_and_trail(spark):
    # Made-up quotes and stage trails: ties at one instant, an entry before creation,
    # entries after the as-of instant, a quote reopened after a loss, a quote without trail.
    quotes = [
        (1, _ts(0), 1, 10, 1, None, None, D("100.00"), D("90.00"), 1, None, 6),
        (2, _ts(20), 1, 10, None, None, "Indicação: Ana.", D("200.00"), D("150.00"), 1, None, 7),
        (3, _ts(45), 2, 11, 7, 5, None, D("50.00"), D("50.00"), 1, None, 3),
        (4, _ts(70), 2, 11, 7, None, None, D("10.00"), D("10.00"), 1, None, 1),
        (5, _ts(95), 1, 10, 1, None, None, D("70.00"), D("70.00"), 1, None, 2),
        (6, _ts(5), 1, 10, 1, None, None, D("1.00"), D("1.00"), 2, None, 1),
    ]
    trail = [
        (1, 1, 1, _ts(-1)), (2, 1, 2, _ts(31)), (3, 1, 6, _ts(31)), (4, 1, 4, _ts(31)),
        (5, 2, 1, _ts(20)), (6, 2, 7, _ts(40)), (7, 2, 5, _ts(61)), (8, 2, 6, _ts(62, 1)),
        (9, 3, 1, _ts(45)), (10, 3, 3, _ts(59, 23)), (11, 3, 6, _ts(140)),
        (12, 5, 1, _ts(95)), (13, 5, 2, _ts(96)), (14, 6, 1, _ts(5)),
    ]
    return spark.createDataFrame(quotes, QUOTE), spark.createDataFrame(trail, TRAIL)


def _naive_positions(quotes, trail, t_date):
    """Every month end paired with every quote and every earlier trail row, top 1."""
    months, m = [], dt.date(2021, 1, 1)
    while m <= t_date:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        months.append(min(nxt - dt.timedelta(days=1), t_date))
        m = nxt
    out = {}
    for d in months:
        for q in quotes:
            if q["type_id"] != 1 or q["created_at"].date() > d:
                continue
            rows = [r for r in trail if r["quote_id"] == q["id"] and r["entered_at"].date() <= d]
            if not rows:
                continue
            top = max(rows, key=lambda r: (r["entered_at"], r["id"]))
            key = (d, q["id"])
            out[key] = top["stage_id"]
    return out


def _assert_snapshot_matches_naive(spark, quotes, trail):
    registry = spark.createDataFrame(
        [("stage", i, "OPEN" if i <= 5 else ("WON" if i == 6 else "LOST")) for i in range(1, 8)],
        "kind string, id bigint, group_name string",
    )
    got = facts.fact_funnel_position(quotes, trail, registry)
    t_date = max(q["created_at"] for q in quotes.collect()).date()
    naive = _naive_positions(quotes.collect(), trail.collect(), t_date)
    expected = {}
    for (d, qid), stage in naive.items():
        expected[(d, stage)] = expected.get((d, stage), 0) + 1
    observed = {}
    for r in got.collect():
        k = (r["position_date"], r["sk_stage"])
        observed[k] = observed.get(k, 0) + r["quotes"]
    assert observed == expected


def test_funnel_snapshot_equals_naive_definition(spark):
    quotes, trail = _quotes_and_trail(spark)
    _assert_snapshot_matches_naive(spark, quotes, trail)


def test_funnel_snapshot_with_one_hot_quote(spark):
    # Made-up data: quote 1 holds most trail rows, with several entries a day, many in the
    # same month, exact duplicate rows and ties at one instant; quote 2 is small.
    quotes = spark.createDataFrame(
        [
            (1, _ts(0), 1, 10, 1, None, None, D("100.00"), D("90.00"), 1, None, 6),
            (2, _ts(40), 1, 11, 1, None, None, D("50.00"), D("45.00"), 1, None, 2),
            (3, _ts(150), 1, 11, 1, None, None, D("10.00"), D("9.00"), 1, None, 1),
        ],
        QUOTE,
    )
    rows, rid = [], 0
    for day in range(0, 160, 2):
        for hour in (1, 9, 9, 17):
            rid += 1
            rows.append((rid, 1, 1 + (rid * 5) % 7, _ts(day, hour)))
    rows += rows[10:14]
    rows += [(9000, 2, 1, _ts(40)), (9001, 2, 3, _ts(75)), (9002, 2, 2, _ts(75))]
    trail = spark.createDataFrame(rows, TRAIL)
    _assert_snapshot_matches_naive(spark, quotes, trail)


def test_positions_at_matches_brute_force(spark):
    quotes, trail = _quotes_and_trail(spark)
    scoped = quotes.where("type_id = 1 and cancelled_at is null")
    for day in (30, 31, 60, 62, 100):
        d = (dt.datetime(2021, 1, 1) + dt.timedelta(days=day)).date()
        got = {r["id"]: r["position_stage"] for r in facts.positions_at(scoped, trail, F.lit(d)).collect()}
        naive = {
            qid: s for (dd, qid), s in _naive_positions(quotes.collect(), trail.collect(), d).items() if dd == d
        }
        assert got == naive


def test_point_in_time_state(spark):
    quotes, trail = _quotes_and_trail(spark)
    q = quotes.withColumn("closed_at", F.lit(None).cast("timestamp_ntz"))
    at = _ts(61, 0)
    got = {r["id"]: r for r in rules.point_in_time_state(q, trail, F.lit(at)).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[2]["stage_at"] == 7 and not got[2]["is_open_at"]
    assert got[3]["stage_at"] == 3 and got[3]["is_open_at"]


def test_installment_schedule_parts_add_up(spark):
    rows = [(1, D("100.01"), 2, dt.date(2024, 1, 31)), (2, D("999.99"), 1, dt.date(2024, 2, 1)),
            (3, D("10.00"), 3, dt.date(2024, 3, 1))]
    sales = spark.createDataFrame(
        rows, "id bigint, net_total decimal(14,2), plan_id smallint, win_date date"
    ).withColumn("stage_id", F.lit(6).cast("smallint"))
    registry = spark.createDataFrame(
        [("plan", 1, 1), ("plan", 2, 3), ("plan", 3, 12)], "kind string, id bigint, sort_order smallint"
    )
    got = rules.installment_schedule(sales, registry).orderBy("quote_id", "number").collect()
    first = [r["amount"] for r in got if r["quote_id"] == 1]
    assert first == [D("30.00"), D("35.01"), D("35.00")]
    assert [r["due_on"] for r in got if r["quote_id"] == 1] == [
        dt.date(2024, 2, 3), dt.date(2024, 3, 4), dt.date(2024, 4, 3)
    ]
    for qid, parts in itertools.groupby(got, key=lambda r: r["quote_id"]):
        parts = list(parts)
        assert sum(p["amount"] for p in parts) == {1: D("100.01"), 2: D("999.99"), 3: D("10.00")}[qid]


def test_commission_accrual_dates(spark):
    sales = spark.createDataFrame(
        [(1, D("1000.00"), D("1.00"), None, None, 3, 4, dt.date(2024, 1, 31)),
         (2, D("500.00"), D("0.00"), 9, D("2.00"), None, None, dt.date(2024, 2, 10))],
        "id bigint, net_total decimal(14,2), seller_rate decimal(5,2), partner_id bigint, "
        "partner_rate decimal(5,2), designer_id bigint, supervisor_id bigint, win_date date",
    ).withColumn("stage_id", F.lit(6).cast("smallint"))
    recv = spark.createDataFrame([(10, 1)], "id bigint, quote_id bigint")
    inst = spark.createDataFrame([(100, 10)], "id bigint, receivable_id bigint")
    pay = spark.createDataFrame([(1000, 100, dt.date(2024, 3, 15))], "id bigint, installment_id bigint, paid_on date")
    got = {(r["quote_id"], r["kind"]): r for r in rules.commission_accrual(sales, recv, inst, pay).collect()}
    assert set(got) == {(1, "SELLER"), (1, "DESIGNER"), (1, "SUPERVISOR"), (2, "PARTNER")}
    s = got[(1, "SELLER")]
    assert (s["amount"], s["accrual_month"], s["calculated_on"], s["paid_on"]) == (
        D("10.00"), "2024-01", dt.date(2024, 2, 1), dt.date(2024, 4, 14)
    )
    assert got[(2, "PARTNER")]["paid_on"] is None
    assert got[(1, "DESIGNER")]["amount"] == D("2.50")


def test_quote_pricing_tiers(spark):
    current = spark.createDataFrame(
        [(1, D("0.00"), D("0"), D("0")), (2, D("10.00"), D("0"), D("0")), (3, D("10.01"), D("0"), D("0"))],
        "id bigint, discount_pct decimal(5,2), gross_total decimal(14,2), net_total decimal(14,2)",
    )
    lines = spark.createDataFrame(
        [(1, D("100.00"), D("10.00"), None), (2, D("100.05"), None, None), (3, D("1.00"), None, dt.datetime(2024, 1, 1))],
        "quote_id bigint, line_total decimal(14,2), line_cost decimal(14,2), cancelled_at timestamp_ntz",
    )
    got = {r["id"]: r for r in rules.quote_pricing(current, lines).collect()}
    assert got[1]["seller_rate"] == D("1.00") and got[1]["net"] == D("100.00")
    assert got[2]["discount"] == D("10.01") and got[2]["seller_rate"] == D("0.75")
    assert got[3]["gross"] == D("0.00") and got[3]["seller_rate"] == D("0.50")
