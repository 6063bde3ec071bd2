"""tendero: retail analytics for an online shop, written as Spark DataFrame jobs.

From a table of order lines and a table of customer reviews the package computes
sales and review KPIs, ranks delivery districts and their leading categories,
segments customers with K-Means, classifies review sentiment with TF-IDF and
multinomial Naive Bayes, and mines association rules between products.

Layout:

* ``tendero.sources``   -- reading tables and uploaded workbooks, validating inputs, writing results
* ``tendero.functions`` -- column expressions shared by the operators (rounding, labels, tokens)
* ``tendero.operators`` -- DataFrame-in, DataFrame-out analyses
* ``tendero.plans``     -- runnable jobs of ``(spark, data_dir)`` that read the shop tables
* ``tendero.streaming`` -- the same KPIs kept up to date over streams of order lines and reviews
"""

__version__ = "0.1.0"
