"""Retail loyalty analytics on Spark.

Reads purchase lines in three source layouts, cleans them, builds a balanced
customer-by-period panel with spending segments and loyalty measures, and
estimates the effect of a loyalty programme with difference-in-differences,
augmented and synthetic difference-in-differences.  Descriptive and chart
tables, data-quality reports and a churn classifier round it off.
"""

__version__ = "0.1.0"
