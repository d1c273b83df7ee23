"""tillroll: retail sales analytics on Spark.

Raw invoice lines are profiled and cleaned (bronze to silver), modelled as a
checked star schema (gold), summarised into KPIs and reports, and loaded into a
warehouse. Every step is a DataFrame transformation that runs distributed.
"""

__version__ = "0.1.0"
