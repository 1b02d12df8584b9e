"""Returned units against a replay of all sales and returns, one by one."""

import datetime as dt
import random

from clvspark.operators import returns
from clvspark.operators.returns import net_of_returns
from clvspark.schema import INVOICE_LINE_SCHEMA


def _replay(rows):
    """Take every return from the sales before it, latest first."""
    sales = [[r, r[3]] for r in rows if "C" not in (r[0] or "C") and r[3] > 0 and None not in r]
    for back in sorted((r for r in rows if "C" in (r[0] or "") and r[3] is not None and r[3] < 0 and r[6] is not None), key=lambda r: r[4]):
        units = -back[3]
        fitting = [s for s in sales if s[0][6] == back[6] and s[0][1] == back[1] and s[0][4] <= back[4]]
        for sale in sorted(fitting, key=lambda s: (s[0][4], s[0][5], s[0][0], s[0][3]), reverse=True):
            taken = min(units, sale[1])
            sale[1] -= taken
            units -= taken
    return sorted((r[0], r[1], r[3], r[4], r[5], r[6], r[3] - left, left * r[5]) for r, left in sales)


def test_equals_a_replay(spark):
    draw = random.Random(5)
    now = dt.datetime(2011, 1, 1)
    rows = []
    for i in range(900):
        back = draw.random() < 0.4
        invoice = f"{'C' if back else ''}{draw.randint(100, 130)}"
        units = float(draw.randint(1, 6)) * (-2 if back and draw.random() < 0.9 else 1)
        rows.append((
            invoice, draw.choice("pq"), None if back and draw.random() < 0.2 else "mug", units, now + dt.timedelta(days=draw.randint(0, 20)),
            None if back and draw.random() < 0.2 else float(draw.randint(1, 3)), draw.choice([1, 2, 3, None]), "France", now,
        ))
    rows += rows[:50]
    found = net_of_returns(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA).repartition(5)).collect()
    wanted = _replay(rows)
    assert sorted(map(tuple, found)) == wanted
    assert any(r[6] == r[2] for r in wanted) and any(0 < r[6] < r[2] for r in wanted) and any(r[6] == 0 for r in wanted)


def test_without_returns_customers_keep_everything(spark, hand_lines):
    rows = net_of_returns(hand_lines.where("quantity > 0")).collect()
    assert {r.returned for r in rows} == {0.0} and sum(r.net_total for r in rows if r.customer_id == 3) == 300.0
    assert net_of_returns(hand_lines.limit(0)).count() == 0


def test_more_lines_make_more_tasks(spark, hand_lines, monkeypatch):
    monkeypatch.setattr(returns, "TASK_LINES", 1)
    assert net_of_returns(hand_lines).rdd.getNumPartitions() == hand_lines.count()
