"""postpulse: batch and streaming analytics over scraped social-media posts, on Spark.

The package lands zipped JSON Lines drops, reads them into typed post rows and
answers questions about them (busiest days, emoji and mention rankings, author
activity, threads, mention graphs, sketches) as plain DataFrame plans that
Catalyst optimises and any Spark cluster can run.

Layout:

- ``functions``: column expressions (posting instant and day, token extraction).
- ``sources``: readers and writers (tables, archives, landed JSON, CSV, results).
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: one function per report or job, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the landing and counters.
"""

__version__ = "0.1.0"
