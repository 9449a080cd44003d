"""Whole jobs: each takes a SparkSession and the folder of stored tables.

Jobs read their inputs from ``<root>/<name>.parquet``, write what they must
write into a fresh folder under the session's checkpoint directory, and
return their result as a DataFrame.
"""
