"""Default reporting dates, fixed so that job results are reproducible."""

from datetime import date

# Exclusive end dates of the 2024 financial year, its first half and its third quarter.
YEAR_END = date(2025, 1, 1)
HALF_YEAR = date(2024, 7, 1)
THIRD_QUARTER_END = date(2024, 10, 1)
