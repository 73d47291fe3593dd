"""Default dates for the named queries, chosen to match the sample tables."""

from datetime import date, datetime

RUN_DATE = date(2024, 1, 15)
RUN_HOUR = 8
MORNING_DEADLINE = datetime(2024, 1, 16, 10)

# The ledger is final up to the last closed date. The open dates after it can still be rebuilt.
FIRST_CLOSED_DATE = date(2023, 9, 1)
LAST_CLOSED_DATE = date(2024, 1, 6)
FIRST_OPEN_DATE = date(2024, 1, 7)
LAST_OPEN_DATE = date(2024, 1, 16)
