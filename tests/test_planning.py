import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from tillpoint.operators import planning
from tillpoint.plans import jobs

CASES = [("monthly_margin", planning.MONTHLY_MARGIN_SQL), ("month_end_stock", planning.MONTH_END_STOCK_SQL),
         ("stock_cover", planning.STOCK_COVER_SQL), ("bought_together", planning.BOUGHT_TOGETHER_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_planning_report_matches_sql(spark, name, sql, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(getattr(jobs, name)(spark, tables), tables, sql)


def test_stock_cover_by_hand(spark):
    """Ten sold in 30 days; stock and minimum may be as large as the columns allow."""
    products = spark.sql("""select * from values
        (1L, 5L, 20, 5, true), (2L, 5L, 20, 25, true), (3L, 5L, 20, null, true), (4L, 5L, 20, 5, true),
        (5L, 5L, 2000000000, -1000000000, true), (6L, 5L, -3, -9, true), (7L, 5L, 20, 5, false)
        as t(id, company_id, stock_qty, min_qty, active)""")
    invoices = spark.sql("""select * from values (1L, timestamp_ntz'2024-12-01 12:00:00'), (2L, timestamp_ntz'2024-12-31 12:00:00'),
        (3L, timestamp_ntz'2024-12-01 11:59:59') as t(id, sold_at)""")
    lines = spark.sql("""select * from values (1L, 1L, 12), (2L, 1L, -2), (3L, 1L, 50), (1L, 2L, 10), (2L, 3L, 10), (2L, 5L, 10),
        (1L, 6L, 10), (3L, 4L, 10) as t(sale_id, product_id, qty)""")
    got = {r.product_id: (r.sold_qty, r.days_left, r.days_to_low) for r in
           planning.stock_cover(products, invoices, lines).collect()}
    assert got == {1: (10, 60.0, 45.0), 2: (10, 60.0, 0.0), 3: (10, 60.0, None), 4: (0, None, None),
                   5: (10, 6e9, 9e9), 6: (10, 0.0, 18.0)}
