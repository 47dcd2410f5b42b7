"""corpusloom: text mining, recommendation and knowledge-graph jobs on Spark.

Every public function maps DataFrames to DataFrames. The heavy lifting is
declared with Spark SQL expressions and ``pyspark.ml`` estimators so that
Catalyst plans it and the work stays distributed.
"""

__version__ = "0.1.0"
