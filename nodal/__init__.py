"""nodal: day-ahead locational electricity prices on Spark.

The package lands daily market reports, types them into UTC price events,
builds hourly and daily price tables, runs the same hourly aggregate as an
event-time stream, reconciles the two paths and serves rankings and
time series from the tables. Every function takes and returns Spark
DataFrames; I/O sits at the edges in ``sources``, ``sinks`` and ``plans``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
