"""loglake: load a partitioned message log into a time-partitioned data lake with Spark.

The package is a set of DataFrame operators (``operators``), column functions
(``functions``), readers (``sources``), writers (``sinks``), batch jobs
(``plans``) and Structured Streaming jobs (``streaming``).  Every operator is a
plain ``DataFrame -> DataFrame`` function so jobs chain them with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
