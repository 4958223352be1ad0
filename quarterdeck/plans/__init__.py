"""Jobs: compositions of sources, operators and sinks, one per published result.

Each job function takes ``(spark, raw_dir)``, where ``raw_dir`` is the folder
holding the raw input tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that store tables write under the session's shared storage folder.
"""
