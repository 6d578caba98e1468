"""Default dates used by the plans."""

from datetime import date

# Start of the tables' history, and the reference date for reports and retention.
HISTORY_START = date(2024, 1, 1)
AS_OF = date(2024, 4, 15)

# Start of the last week; the central topic retains no earlier messages.
LAST_WEEK = date(2024, 4, 8)

# Models are trained on data before this date and evaluated on the rest.
TRAINING_END = date(2024, 3, 18)
