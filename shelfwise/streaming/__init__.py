"""Live jobs on Structured Streaming: sales velocity, store hourly sales, count
variance, open stockouts, staff productivity and reorder alerts.

Each job has a transformation from a streaming DataFrame to a streaming DataFrame,
and a runner that starts it with a checkpoint and a sink (see ``sinks``).
"""
