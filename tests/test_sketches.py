"""Tests comparing sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

from tellerlake.analytics import sketches
from tellerlake.jobs import JOBS
from tellerlake.sources.scratch import materialize
from tests.building import make_fact, make_df, collect_tuples
from tests.comparing import run_reference_query


def test_active_customers_are_counted_once_across_months_and_channels(spark):
    rng, rows, exact_customers = Random(1), [], defaultdict(set)
    for _ in range(90_000):
        day = rng.choice([date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)])
        channel = rng.choice(["ATM", "Mobile"])
        customer_id = f"C{rng.randrange(50_000)}"
        rows.append((day, channel, customer_id))
    columns = ("transaction_date", "transaction_channel", "customer_id")
    rows = [dict(zip(columns, row)) for row in [*rows, (date(999, 1, 1), "ATM", " ")]]
    for row in rows:
        for prefix_length in (4, 7):
            for channel in (row["transaction_channel"], "All"):
                exact_customers[
                    str(row["transaction_date"])[:prefix_length], channel
                ].add(row["customer_id"])

    fact_df = make_fact(spark, [*rows, {"transaction_status": "Failed"}])
    estimates = collect_tuples(
        sketches.active_customers(materialize(sketches.customer_sketches(fact_df)))
    )
    assert [row[:2] for row in estimates] == sorted(exact_customers)
    for period, channel, estimate in estimates:
        assert abs(estimate / len(exact_customers[period, channel]) - 1) < 0.03


def test_quantiles_are_input_amounts_within_rank_error(spark):
    rng = Random(2)
    skewed_amounts = sorted(round(rng.lognormvariate(5, 2), 1) for _ in range(60_000))
    groups = {"INR": skewed_amounts, None: [3.0]}
    rows = [
        {"currency": currency, "amount": amount}
        for currency in groups
        for amount in groups[currency]
    ]
    rows += [
        {"amount": float("nan")},
        {"amount": float("inf")},
        {"transaction_status": "Failed"},
    ]

    estimates = collect_tuples(
        sketches.amount_quantiles(make_fact(spark, rows).repartition(5))
    )
    assert len(estimates) == 8
    for _, currency, percentile, count, amount in estimates:
        amounts = groups[currency]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - count / 1000 - 1
            <= count * percentile / 100
            <= max_rank + count / 1000 + 1
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(hot=60_000, edge=1000, under=799) + Counter(
        f"v{n}" for n in range(138_201)
    )
    values = [f" {value}" for value in counts.elements()] + [None, "", "  "] * 2000
    Random(3).shuffle(values)
    df = make_df(
        spark, "busy string, blank string", [(value, None) for value in values]
    )

    heavy_hitters = collect_tuples(
        sketches.heavy_hitters(materialize(df), ["busy", "blank"])
    )
    assert [row[:2] for row in heavy_hitters] == [("busy", "edge"), ("busy", "hot")]
    for _, value, estimate, total in heavy_hitters:
        assert total == 200_000 and abs(estimate - counts[value]) <= total / 1000


def test_sketch_jobs_match_exact_extract_results_within_tolerance(spark, data_root):
    extract_path = f"{data_root}/sf0.001"
    completed_pdf = run_reference_query(
        "completed_transactions", extract_path
    ).to_pandas()

    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(JOBS["approx_active_customers"](spark, extract_path))
    }
    for month, rows in completed_pdf.groupby(
        completed_pdf.transaction_date.astype(str).str[:7]
    ):
        assert abs(estimates[month, "All"] - rows.customer_id.nunique()) <= 2

    quantiles_df = JOBS["approx_amount_quantiles"](spark, extract_path)
    payment_filter = "transaction_type == 'Payment' and currency == 'INR'"
    amounts = sorted(completed_pdf.query(f"{payment_filter} and amount < inf").amount)
    rows = collect_tuples(
        quantiles_df.where(payment_filter), "percentile", "row_count", "approx_amount"
    )
    assert [row[:2] for row in rows] == [(p, len(amounts)) for p in (50, 90, 95, 99)]
    for percentile, count, amount in rows:
        assert amount in amounts[count * percentile // 100 - 2 :][:4]

    raw_pdf = spark.read.parquet(f"{extract_path}/raw_transactions.parquet").toPandas()
    account_counts = Counter(filter(None, raw_pdf.account_id.dropna().str.strip(" ")))
    heavy_hitters_df = JOBS["approx_heavy_hitters"](spark, extract_path).where(
        "column_name = 'account_id'"
    )
    thresholds = (0.005 * account_counts.total(), 0.004 * account_counts.total())
    required, allowed = (
        {account for account, n in account_counts.items() if n >= threshold}
        for threshold in thresholds
    )
    assert (
        required
        <= {account for (account,) in collect_tuples(heavy_hitters_df, "key_value")}
        <= allowed
    )
