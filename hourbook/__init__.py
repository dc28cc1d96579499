"""hourbook: cumulative usage totals on Spark.

Reads a state snapshot (starting totals per asset) and an activity log,
sums the activity per asset, adds it to each starting total, checks the
result against the output contract and publishes it as a replaced table with
a completion marker.  Structured Streaming jobs turn completion events into
notification messages.  Everything is DataFrame operations and built-in
functions, planned by Catalyst.
"""

from hourbook.operators.events import notifications
from hourbook.operators.rollup import recent_hours, roll_up, updated_status
from hourbook.plans.flight_hours_job import run_flight_hours_job
from hourbook.plans.publish import publish_and_notify
from hourbook.streaming.notifications import start_notification_stream
from hourbook.streaming.rollup import start_streaming_rollup

__version__ = "0.1.0"

__all__ = [
    "notifications",
    "publish_and_notify",
    "recent_hours",
    "roll_up",
    "run_flight_hours_job",
    "start_notification_stream",
    "start_streaming_rollup",
    "updated_status",
]
