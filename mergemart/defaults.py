"""Default arguments for the predefined queries."""

from datetime import UTC, datetime

# Splits earlier from later batches and training PRs from scored PRs. Also the default replay date.
CUT_OFF = datetime(2025, 1, 1, tzinfo=UTC)

# Default organisation for single-organisation reports.
ORGANISATION = "quorvane"
