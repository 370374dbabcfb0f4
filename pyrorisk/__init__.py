"""pyrorisk: daily fire-risk panels, features, labels and classifier comparison on Spark.

Every public function is a lazy DataFrame -> DataFrame transformation (or a small
pyspark.ml estimator) so that Catalyst plans the whole job and nothing large is
pulled to the driver.
"""

__version__ = "0.1.0"
