"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

``tilth.sources.datasets`` lists the tables in that directory. A query that runs a job creates a
fresh working directory under ``spark.checkpoint.dir`` and returns the output written there.
"""
