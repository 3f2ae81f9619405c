"""Structured Streaming forms of the periodic jobs.

The feeds are read as file streams in arrival order.  Every micro-batch is
first appended to a bronze table keyed by its batch id (a replayed batch
replaces itself), then the runs it can affect are recomputed from bronze
with the batch plans and replaced in the output tables.  Late or
clock-skewed rows therefore never drop or double a row, and progress
survives a stop through the checkpoint and the run tables.
"""
