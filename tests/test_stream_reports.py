"""Reports over landed order lines against plain Python on made-up lines."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from ordersmith.plans import stream_reports as reports

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LINE = (
    "kafka_partition int, kafka_offset long, invoice_no string, stock_code string, quantity int, "
    "unit_price double, line_amount double, invoice_time timestamp, customer_id string, country string, is_cancellation boolean"
)


def made_up_lines(n, seed):
    r = random.Random(seed)
    out = []
    for i in range(n):
        back = r.random() < 0.3
        count = r.choice([1, 2, 5, 90]) * (-1 if back and r.random() < 0.9 else 1)
        at = None if r.random() < 0.05 else START + dt.timedelta(minutes=30 * r.randrange(400))
        item, who = r.choice(["S1", "S2", "s2"]), r.choice(["1", "2", None])
        out.append((i % 2, i, f"{'C' if back else ''}{i}", item, count, 0.5, count * 0.5, at, who, "France", back))
    return out


def cancellations(lines):
    out = set()
    for part, offset, no, item, count, _, _, at, who, _, back in lines:
        if back:
            fits = [
                (x[7], x[0], x[1], x[2]) for x in lines
                if not x[10] and x[4] > 0 and who and at and x[7] and (x[8], x[3]) == (who, item) and x[7] <= at
            ]
            best = max(fits, default=(None,) * 4)
            out.add((part, offset, no, who, item, count, best[3], best[0]))
    return out


def trending(lines):
    sold = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for line in lines:
        if not line[10] and line[4] > 0 and line[7]:
            hour = line[7].replace(minute=0)
            for later in range(1, 25):
                total = sold[hour + dt.timedelta(hours=later)][line[3]]
                total[0] += line[4]
                total[1] += line[6]
    return {
        (end, rank, item, units, revenue)
        for end, items in sold.items()
        for rank, (_, item, units, revenue) in enumerate(sorted((-u, i, u, v) for i, (u, v) in items.items())[:2], 1)
    }


def reorders(lines):
    stock, out = defaultdict(lambda: 50), set()
    for line in sorted((x for x in lines if x[7]), key=lambda x: (x[7], x[0], x[1])):
        item, ordered = line[3], 0
        stock[item] -= line[4]
        while stock[item] < 20:
            stock[item] += 50
            ordered += 50
        if ordered:
            out.add((line[0], line[1], item, line[7], ordered, stock[item]))
    return out


def utc(rows):
    return {tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows}


def test_reports_match_plain_python(spark):
    lines = made_up_lines(900, 3)
    df = spark.createDataFrame(lines, LINE)
    assert utc(reports.match_cancellations(df).collect()) == cancellations(lines)
    assert utc(reports.trending_items(reports.hourly_item_sales(df), most=2).collect()) == trending(lines)
    got = reports.stock_reorders(df)
    assert utc(got.collect()) == reorders(lines) and got.columns == reports.REORDER_COLUMNS
    for report in (reports.match_cancellations, reports.stock_reorders):
        assert report(df.limit(0)).isEmpty()
