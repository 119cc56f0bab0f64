"""quire: scholarly-article metadata on Spark.

Harvest paged XML search results, keep them in a document store, flatten the
stored records into author and paper tables, and cluster author rows with
per-field word embeddings, PCA and k-means.  Every step is a DataFrame
transformation, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
