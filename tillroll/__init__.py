"""tillroll: retail invoice analytics on Spark DataFrames.

The package turns raw invoice lines into cleaned, classified lines, reports on
revenue, products, prices and regions, and groups customers into value tiers
with k-means over recency, frequency and monetary value.  Every operator takes
and returns DataFrames, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
