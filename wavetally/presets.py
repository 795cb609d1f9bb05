"""Parameters for the predefined queries. The underlying jobs also accept other values."""

from datetime import date

REPORT_WAVES = "202602160001,202603020001"
REPORT_DAY = date(2026, 3, 15)

# Models are trained on data reported before this day and score data from this day onward.
SPLIT_DAY = date(2026, 3, 9)
