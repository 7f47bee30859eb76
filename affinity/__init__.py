"""Distributed similarity search and recommendation over review tables.

The package turns a table of star-rated reviews into:

* similar-business graphs (exact Jaccard, or MinHash banding confirmed exactly),
* TF-IDF word profiles of businesses and users, matched by set cosine,
* item-based and user-based collaborative-filtering models and predictions,
* hold-out evaluation (RMSE, largest error, record errors, precision / recall),
* streaming ingestion of a JSON review feed, with incremental statistics.

Every operator is a function from DataFrames to a lazy DataFrame built from
built-in Spark SQL expressions, so Catalyst and adaptive query execution plan
the joins and aggregations.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
