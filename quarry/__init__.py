"""quarry: Spark-native reports over loans, prices, incidents, client streams,
IPv4 columns and labelled exams.

Every job is a chain of ``DataFrame -> DataFrame`` operators built from
Spark's own expressions, so Catalyst can push filters into the Parquet scan,
prune columns and plan joins; only fitted-model parameters and scores ever
reach the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
