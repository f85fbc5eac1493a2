"""Gradient-boosted trees and their data preparation as Spark DataFrame jobs.

The package covers the whole workflow of a boosted-tree project on large tables:
reading raw CSV landing files, cleaning, category dictionaries, feature assembly,
reproducible splits, histogram-based boosting (logistic, softmax, squared error),
scoring of single vectors or arrays of vectors, ROC AUC, and saving / reloading
models and pipelines.  Every step that touches rows runs as a Spark job; the driver
only ever holds objects whose size is bounded by model parameters (trees, cut
points, winning splits), never by the data.
"""

__version__ = "0.1.0"
