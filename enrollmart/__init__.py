"""Enrollment and dropout analytics on Spark.

Cleans raw semester enrollment records, builds a dimensional warehouse with
versioned student profiles and money measures, checks it, loads it, and
answers dropout reports and dashboard KPIs, all as DataFrame operators.
"""

__version__ = "0.1.0"
