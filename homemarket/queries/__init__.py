"""Built-in reports over the warehouse. Each takes a SparkSession and the warehouse path and returns a DataFrame.

Queries that run a job or persist a table write to a new directory under ``spark.checkpoint.dir`` and return a DataFrame
backed by it. To choose the output location, call the job in ``plans`` or ``streaming`` directly.
``catalog.QUERIES`` registers all queries by name.
"""
