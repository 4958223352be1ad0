"""Hand-worked rows for income per quarter and standing among peers."""

import datetime as dt

from quarterdeck.operators.panel import quarterly_income


def test_income_needs_the_quarter_before(spark):
    # Made-up filings for the test; bank 2 skips June, bank 3 files on a day that ends no quarter.
    filed = [
        (1, dt.date(2022, 12, 31), 9.0, 1.0, 4.0), (1, dt.date(2023, 3, 31), 3.0, 1.0, 1.0),
        (1, dt.date(2023, 6, 30), 7.0, 2.0, 3.0), (1, dt.date(2023, 9, 30), 12.0, 3.0, None),
        (1, dt.date(2023, 12, 31), 20.0, 5.0, 8.0),
        (2, dt.date(2023, 3, 31), 3.0, 1.0, 1.0), (2, dt.date(2023, 9, 30), 9.0, 1.0, 5.0),
        (3, dt.date(2023, 3, 30), 3.0, 1.0, 1.0), (None, dt.date(2023, 3, 31), 3.0, 1.0, 1.0),
    ]
    silver = spark.createDataFrame(filed, "cert int, report_date date, interest_income double, interest_expense double, net_income double")
    got = {(r[0], r[1].isoformat()): tuple(r[2:]) for r in quarterly_income(silver).collect()}
    assert got == {
        (1, "2022-12-31"): (None, None, None, None),
        (1, "2023-03-31"): (2.0, 1.0, None, None),
        (1, "2023-06-30"): (3.0, 2.0, None, None),
        (1, "2023-09-30"): (4.0, None, None, None),
        (1, "2023-12-31"): (6.0, None, 15.0, None),
        (2, "2023-03-31"): (2.0, 1.0, None, None),
        (2, "2023-09-30"): (None, None, None, None),
    }
