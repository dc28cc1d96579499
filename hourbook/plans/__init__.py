"""Jobs: the batch roll-up job, the end-to-end publish run, and jobs over table folders."""

from hourbook.plans.flight_hours_job import RunReport, conform_status, run_flight_hours_job
from hourbook.plans.publish import PublishLayout, publish_and_notify, record_marker_event

__all__ = [
    "PublishLayout",
    "RunReport",
    "conform_status",
    "publish_and_notify",
    "record_marker_event",
    "run_flight_hours_job",
]
