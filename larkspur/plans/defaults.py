"""Default job parameters, used when a caller gives none."""

import datetime as dt

# Run time used by the jobs when no as_of is given: a Monday morning, four
# minutes past the hour, as the hourly monitor runs.
DEFAULT_AS_OF = dt.datetime(2025, 2, 24, 9, 4, tzinfo=dt.timezone.utc)
