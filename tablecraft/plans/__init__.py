"""Jobs that bind the generic operators to the sport, film and web-traffic tables.

Every public job takes ``(spark, source_root)``, where ``source_root`` holds
one Parquet folder per source table, and returns a DataFrame. Jobs that store
models write them under a fresh folder in the session's checkpoint location
and return what they stored.
"""
