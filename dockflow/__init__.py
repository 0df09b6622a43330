"""dockflow: bike- and scooter-share station, trip and live-feed analytics on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame (or, for jobs that land
tables, a function that writes and returns what it wrote).  Nothing collects data to the
Spark driver; work is expressed with DataFrame operations so Catalyst and AQE plan it.
"""

__version__ = "0.1.0"
