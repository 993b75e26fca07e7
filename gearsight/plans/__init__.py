"""Jobs over a folder of stored tables.

Each job takes a Spark session and the folder that holds the tables
(``turbine_messages``, ``turbine_status``, ``sensor_files``,
``training_runs`` and ``model_promotions`` as Parquet) and returns a
DataFrame. Jobs that write intermediate tables put them in fresh folders
under the session's ``spark.checkpoint.dir``.
"""
