"""Session analytics for shop events on Spark.

Events arrive as headed CSV files or JSON messages, are typed and appended to
a raw events table, reduced to one feature row per session, validated, and
used to train, evaluate and apply a purchase classifier.  Each step is a
function over DataFrames built from Spark's own expressions; `plans` holds
the jobs that wire the steps to tables.
"""

__version__ = "0.1.0"
