"""ordersight: repeat-purchase analytics for a marketplace, on Spark.

The package turns raw marketplace tables (buyers, orders, order lines,
payments, reviews, products, merchants, zip coordinates and a category
translation) into a labelled first-order feature table, reports on it, and
trains and evaluates repeat-purchase classifiers, all as Spark jobs.

Sub-packages:

* ``sources``   -- declared-schema readers and writers of the raw tables.
* ``functions`` -- column expressions (calendar parts, day differences,
  geodesic distance, labels, rounding helpers).
* ``operators`` -- relational building blocks (roll-ups, ranks, quantiles,
  geocoding, person timelines).
* ``plans``     -- end-to-end jobs: the feature table, profiles and reports,
  model training and comparison.
* ``ml``        -- fitted stages: split, imputation, scaling, encoding,
  oversampling, classifiers, metrics.
* ``streaming`` -- incremental jobs: streaming repeat labels and batched
  upserts of the feature table.
"""

__version__ = "0.1.0"
