"""salesprep: preparing and summarizing retail order feeds with Spark.

The package reads regional order feeds, return claims and sales quotas,
cleans and conforms them, joins claims to order lines and publishes detail
and summary tables. Everything is expressed with DataFrames so that Spark's
optimizer plans the work and it scales with the cluster.

Layout:

* :mod:`salesprep.functions` - column expressions (parsing, dates, labels)
* :mod:`salesprep.operators` - DataFrame operators (cleaning, joins, sketches)
* :mod:`salesprep.sources` - readers and writers (Parquet, CSV, workbooks, tables)
* :mod:`salesprep.plans` - the jobs and reports built from them
* :mod:`salesprep.streaming` - the streaming forms of the jobs
"""

__version__ = "0.1.0"
