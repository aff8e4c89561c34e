"""reelsim: similarity search and rating prediction on large user-item tables, on Spark.

Every public function takes DataFrames (or a session and paths) and returns a lazy
DataFrame; nothing is collected to the driver. See the README for the job catalogue.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
