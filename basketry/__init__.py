"""basketry: purchase-propensity and recommendation jobs for an online lens retailer, on Spark.

The package turns raw order, product, customer, e-mail and web exports into
clean tables, item and customer features, item-to-item similarities,
customer-to-item affinity scores, labelled modelling tables, tuned Spark ML
classifiers, recommender baselines and evaluation reports.

Layout:

* ``sources``   -- declared schemas and readers for the raw exports, table writers.
* ``functions`` -- reusable column expressions (text labels, safe numbers, dates, seeded hashes).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs and the named queries, each taking ``(spark, folder)``.
* ``streaming`` -- Structured Streaming and incremental-merge jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
