"""Retail price comparison on Spark.

From dated supermarket price lists, a store directory and a product catalog,
the package finds the widely sold products, computes their market averages and
scores every store by the mean percentage gap between its prices and those
averages. Around the score it offers cleaning, profiling, map and export jobs,
all written as DataFrame transformations with built-in Spark expressions.
"""

__version__ = "0.1.0"
