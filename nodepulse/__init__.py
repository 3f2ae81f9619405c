"""nodepulse: network telemetry and help-desk analytics on Spark.

The package turns raw response-time, CPU, traffic and error samples into
per-node and per-interface snapshots, pairs feeds sampled at slightly
different times, reports silent devices explicitly, logs availability
changes, keeps a rolling history, and cleans and reconciles ticket, lead
and customer records.  Every operator is a plain DataFrame-to-DataFrame
function; I/O lives in :mod:`nodepulse.sources`.
"""

from nodepulse.config import RunConfig

__all__ = ["RunConfig"]
