"""Column helpers against plain Python: exact rounding, money text, ISO times, UTC parts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions.money import is_valid_money, parse_money
from tillroll.functions.numbers import round_ratio
from tillroll.functions.times import parse_iso_datetime, utc_date, utc_month


def _expected(n: int, d: int) -> Decimal | None:
    if d == 0:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_round_ratio_is_exact(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(-10**6, 10**6)) for _ in range(2000)]
    # Exact halves and other edges.
    pairs += [(201, 200), (-201, 200), (1, 8), (-1, 8), (5, 1000), (0, 7), (7, 0),
              (10**17, 3), (-(10**17), 3), (99874999, 1000000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d").alias("r")).collect()
    for r in got:
        assert r["r"] == _expected(r["n"], r["d"]), (r["n"], r["d"], r["r"])


def test_money_shapes(spark):
    texts = ["$0.49", "$1,250.00", "-$12.00", "25.10", "  $3 ", "$1.005", "-1.005",
             "$99,999,999.99", "$100,000,000.00", "N/A", "", "12,34 €", "1e3", "$-5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select(
        "t", is_valid_money("t").alias("ok"), parse_money("t", strict=False).alias("v")).collect()}
    assert got["$0.49"] == (True, Decimal("0.49"))
    assert got["$1,250.00"] == (True, Decimal("1250.00"))
    assert got["-$12.00"] == (True, Decimal("-12.00"))
    assert got["  $3 "] == (True, Decimal("3.00"))
    assert got["-1.005"] == (True, Decimal("-1.01"))
    assert got["$99,999,999.99"] == (True, Decimal("99999999.99"))
    for bad in ["$100,000,000.00", "N/A", "", "12,34 €", "1e3"]:
        assert got[bad] == (False, None), bad
    assert got["$-5"] == (True, Decimal("-5.00"))
    assert got[None] == (True, None)


def test_iso_times_and_utc_parts(spark):
    rows = [("2026-07-01T10:15:00",), ("2026-07-01 10:15:00",), ("2026-07-01T10:15:00Z",),
            ("2026-07-01T01:15:00+02:00",), ("2026-07-01T10:15:00.123456",), ("2026-07-01",),
            ("2026-02-30T10:15:00",), ("yesterday",), (None,)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_iso_datetime("t").alias("ts"))
    got = {r["t"]: r["ts"] for r in df.select(
        "t", F.unix_micros("ts").alias("ts")).collect()}
    base = int(dt.datetime(2026, 7, 1, 10, 15, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert got["2026-07-01T10:15:00"] == got["2026-07-01 10:15:00"] == base
    assert got["2026-07-01T10:15:00Z"] == base
    assert got["2026-07-01T01:15:00+02:00"] == base - 11 * 3600 * 10**6  # 23:15 UTC the day before
    assert got["2026-07-01T10:15:00.123456"] == base + 123456
    for bad in ["2026-07-01", "2026-02-30T10:15:00", "yesterday", None]:
        assert got[bad] is None
    parts = df.where(F.col("t") == "2026-07-01T01:15:00+02:00").select(
        utc_date("ts").alias("d"), utc_month("ts").alias("m")).first()
    assert (parts["d"], parts["m"]) == (dt.date(2026, 6, 30), "2026-06")
