"""casetally: cumulative counts by place and day, reshaped, located and reported on Spark.

Wide daily counter tables and a state testing feed become long, located
series with daily changes (``plans.derived``); reports, leaderboards, quality
checks, forecasts and stored refreshes build on them (``plans``), and
``jobs`` runs each one over a landing folder.
"""

__version__ = "0.1.0"
