"""shopflow: batch and streaming analytics for online-store clickstream events on Spark.

Every public function takes and returns lazy DataFrames (or writes through Spark), so the
caller owns the SparkSession and nothing is collected to the driver.
"""

__version__ = "0.1.0"
