"""Default run parameters shared by every model.

One ``as_of`` date and one ``run_ts`` timestamp are passed to every model of a build so that ages
and audit columns agree across tables and reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Reporting date used for ages and "days since" figures.
AS_OF = dt.date(2025, 6, 30)
# Build time stamped on staged rows and marts.
RUN_TS = dt.datetime(2025, 6, 30, 0, 0, 0, tzinfo=UTC)
# Boundary between "existing" and "newly arrived" deliveries in incremental scenarios.
CUTOFF = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
# Lookback on screening dates for the incremental fact load, in days.
LOOKBACK_DAYS = 7
