"""Periods answered from monthly summaries against the sales themselves."""

from decimal import Decimal

from salesmart import runs


def test_every_period_is_close_to_the_sales(spark, small_dir):
    names = {r.region_id: r.region_name for r in runs.region_dim_upsert(spark, small_dir).collect()}
    sales = [(f"{r.date_key:%Y-%m}", names.get(r.region_id), r.customer_id, r.total_amount)
             for r in runs.fact_sales(spark, small_dir).collect()]
    got = {(r.from_month, r.to_month, r.region_name): r for r in runs.period_kpis(spark, small_dir).collect()}
    months = sorted({s[0] for s in sales})
    expected = 0
    for i, first in enumerate(months):
        for last in months[i::7]:
            within = [s for s in sales if first <= s[0] <= last]
            for region in {None, *(s[1] for s in within)}:
                own = [s for s in within if region is None or s[1] == region]
                row, values = got[first, last, region], [s[3] for s in own]
                assert (row.orders, row.revenue) == (len(own), sum(values, Decimal(0)))
                customers = len({s[2] for s in own if s[2] is not None})
                assert abs(row.approx_customers - customers) <= (2 if customers < 40 else 0.05 * customers)
                median = Decimal(repr(row.approx_median)).quantize(Decimal("0.01"))
                assert median in values
                assert sum(v < median for v in values) <= 0.52 * len(own) and sum(v <= median for v in values) >= 0.48 * len(own)
                expected += 1
    assert expected > 500
    assert len([k for k in got if k[2] is None]) == len(months) * (len(months) + 1) // 2
