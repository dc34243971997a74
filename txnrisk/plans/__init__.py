"""Named jobs. Each takes a session and a data folder holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame."""
