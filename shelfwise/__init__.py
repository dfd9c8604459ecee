"""shelfwise: retail analytics jobs on Spark DataFrames.

The package turns a store's raw tables (order lines, catalogue, web visits and
hits, offer history, spend history, ratings and purchase counts, request
messages) into answers: also-bought recommendations, frequent itemsets and
association rules, the price band in which each category sells most,
visitor profiles, shopper segments, customer lifetime value models and
collaborative-filtering recommendations.  Every job is a plan of DataFrame
operations, so Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
