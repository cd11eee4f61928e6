"""Default dates and time ranges for the predefined queries."""

SERVICE_DAY = "2022-05-07"
PERIOD_START = "2022-05-07 07:30:00"
PERIOD_END = "2022-05-07 23:00:00"

# Models and route corridors are fitted on data before this date and applied from this date onward.
HOLDOUT_START = "2022-05-08"
