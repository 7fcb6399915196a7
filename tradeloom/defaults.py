"""Default dates for the built-in queries. The underlying batch jobs take their dates as arguments."""

import datetime as dt


def default_reporting_year(run_date: dt.date) -> int:
    """Return the last complete calendar year as of ``run_date``."""
    return run_date.year - 1


RUN_DATE = dt.date(2026, 2, 28)
REPORTING_YEAR = default_reporting_year(RUN_DATE)
