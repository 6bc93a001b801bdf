"""Jobs: each loads the marketplace tables from a location, runs operators
with the job's documented parameters, and returns the result DataFrame.

Every job takes ``(spark, location)`` where ``location`` is the folder
holding one Parquet dataset per table."""
