"""telemetron: Spark telemetry turned into uniform, time-stamped index documents.

The library reads the telemetry that Spark itself writes -- metric updates, rolling
event logs, the CSV metrics sink and an executor inventory -- and reproduces what a
metrics reporter and an event listener would have sent to a search index: periodic
metric reports, routed listener events, bulk request bodies and a date-partitioned
document table.  Every step is a DataFrame or Structured Streaming operator, so one job
handles the telemetry of many applications at once.
"""

__version__ = "0.1.0"
