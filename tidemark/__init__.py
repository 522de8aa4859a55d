"""tidemark: incremental table sync, file mirroring and typed bulk loading on Spark.

Change feeds are read past a stored watermark, validated, and merged into keyed
tables so that the newer row wins; files named by changed rows are mirrored
into an object store; wide CSV exports are coerced to a fixed schema with bad
rows set aside; and tables are exported as numbered CSV chunks.  Every step is
a DataFrame function, and the end-to-end syncs run as batch jobs or on
Structured Streaming.
"""

__version__ = "0.1.0"
