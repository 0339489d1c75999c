"""Fixed parameters of the named jobs.

The tables are a snapshot taken at ``SNAPSHOT_AS_OF`` plus the 30 days of
logs that followed, so the board's "now" is the snapshot instant.
"""

from datetime import datetime, timezone

# The board clock: the instant the jobs and technicians snapshot was taken.
SNAPSHOT_AS_OF = datetime(2026, 3, 1, 0, 0, 0, tzinfo=timezone.utc)

# Instant at which jobs_as_of rebuilds the jobs table from the change feed.
JOBS_AS_OF = datetime(2026, 3, 15, 0, 0, 0, tzinfo=timezone.utc)

# Clock of the silent-technician report, and how long silence may last.
SILENCE_AS_OF = datetime(2026, 3, 31, 0, 0, 0, tzinfo=timezone.utc)
SILENCE_HOURS = 24

# How far commands may trail the event-time high-water mark before a
# streaming run drops them.
LATE_AFTER_HOURS = 1

# The saved board selection that facet_filter evaluates: two regions, two
# job types, and the names of technicians 1 and 2.
FACET_REGIONS = ["Harrow Flats", "Quarry Ridge"]
FACET_JOB_TYPES = ["hvac", "plumbing"]
FACET_TECHNICIAN_IDS = [1, 2]

# Size of the hotspot report.
HOTSPOT_TOP = 20
