import pytest

from tests.oracle import assert_same
from tillpoint.operators import reports
from tillpoint.plans import jobs

CASES = [
    ("sale_totals", reports.SALE_TOTALS_SQL),
    ("company_kpis", reports.COMPANY_KPIS_SQL),
    ("company_kpis_literal", reports.COMPANY_KPIS_LITERAL_SQL),
    ("active_company_kpis", reports.ACTIVE_COMPANY_KPIS_SQL),
    ("active_company_kpis_literal", reports.ACTIVE_COMPANY_KPIS_LITERAL_SQL),
    ("lowest_stock", reports.LOWEST_STOCK_SQL),
    ("recent_sales", reports.RECENT_SALES_SQL),
    ("sales_period_report", reports.SALES_PERIOD_REPORT_SQL),
    ("sales_of_day", reports.SALES_OF_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_dashboard_lists_follow_the_top_k_reports(spark, sf_dir):
    import json
    import os
    board = {r.company_id: r for r in jobs.dashboard(spark, sf_dir).collect()}
    kpis = {r.company_id: r for r in jobs.company_kpis(spark, sf_dir).collect()}
    low = jobs.lowest_stock(spark, sf_dir).collect()
    recent = jobs.recent_sales(spark, sf_dir).collect()
    assert board.keys() == kpis.keys()
    for cid, row in board.items():
        assert row.total_sales == kpis[cid].total_sales and row.sales_revenue == kpis[cid].sales_revenue
        for listed, report in ((row.low_stock, low), (row.recent, recent)):
            own = sorted((r for r in report if r.company_id == cid), key=lambda r: r.rank)
            assert [x.asDict() for x in listed] == [{k: r[k] for k in x.asDict()} for x, r in zip(listed, own, strict=True)]
    one = jobs.dashboard(spark, sf_dir, company_id=1).collect()
    assert len(one) == 1 and one[0].total_sales == kpis[1].total_sales
    root = spark.sparkContext.getCheckpointDir().replace("file:", "", 1)
    written = [os.path.join(dp, f) for dp, _, fs in os.walk(root) if "/tillpoint/dashboard-" in dp
               for f in fs if f.endswith(".json")]
    doc = json.loads(open(written[0]).readline())
    assert set(doc) >= {"company_id", "low_stock", "recent", "sales_revenue"}
