"""skyblotter: relate dated incident reports to the weather of their day, on Spark.

The batch layer cleans raw incident files, attaches the site's weather station and that
day's observations, and counts incidents per month and weather condition. The live layer
keeps the same counters current from incident and weather message streams. The serving
layer merges both and turns counters into each condition's share of a month's incidents.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
