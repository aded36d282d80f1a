"""cellar: wine-quality classification jobs on Apache Spark.

The package reads laboratory measurement tables, cleans and deduplicates
them, assembles and scales the 11 numeric features, trains and scores
multinomial logistic regression classifiers, and reports accuracy and
weighted F1.  Every job is a composition of DataFrame, Spark SQL,
Structured Streaming and ``pyspark.ml`` operations on the caller's session.
"""

from cellar.columns import FEATURES, LAB_SHEET_ORDER

__all__ = ["FEATURES", "LAB_SHEET_ORDER"]
__version__ = "0.1.0"
