"""statloom: applied statistics on Spark DataFrames.

Profiling, cleaning, transformations, association analysis, outlier
detection, regression with inference, machine-learning baselines,
clustering, diagnostics and batch scoring. Every operator takes Spark
DataFrames and returns Spark DataFrames; the heavy work runs as Spark SQL
aggregates, joins and windows, and only statistics bounded by the number of
columns, levels or model parameters reach the Spark driver.
"""

__version__ = "0.1.0"
