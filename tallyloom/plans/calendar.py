"""Default reporting calendar of the standard report pack.

The pack reports fiscal year 2025 and closes December 2025; CRM ages are taken
on 15 January 2026, when the year-end pulls are complete.  Every report takes
these as keyword arguments, so another close only changes the call.
"""

from __future__ import annotations

import datetime as dt

REPORT_PERIOD = "2025-01:2025-12"  # the fiscal year reported
PRIOR_PERIOD = "2024-01:2024-12"  # the prior period of equal length
AS_OF_DATE = dt.date(2026, 1, 15)
AS_OF = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)
CLOSE_MONTH = dt.date(2025, 12, 1)
QUOTA = "25000000.00"
MARGIN = 0.70
