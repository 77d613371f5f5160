"""Default dates for the built-in queries, fixed so that results are reproducible."""

from datetime import date, datetime

from rinkside.season import Season

NOW = datetime(2025, 2, 1)
SEASON = Season.around(NOW)
TRAIN_BEFORE = datetime(2023, 7, 1)
PREVIOUS_BUILD = datetime(2025, 1, 1)
LAST_LOAD = date(2025, 1, 21)
