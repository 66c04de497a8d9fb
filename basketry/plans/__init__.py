"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` (plus
optional parameters), reads the folder's tables with declared schemas and
returns the job's result as a DataFrame.  Jobs that write a store, a
quarantine or a stream sink do so under a new folder in the checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote."""
