"""seriesmill: Spark jobs that keep published statistical datasets mirrored and report on them.

The package is a set of functions over DataFrames:

* ``sources``   - readers and writers: tab-separated series files, JSON documents,
                  staged binary files, HTTP fetches and JSON Lines report folders.
* ``functions`` - column expressions shared by the operators (lenient numbers,
                  blank trimming, hashes, URLs, HTML anchors, notification bodies).
* ``operators`` - the table operators themselves (reports, observation hygiene,
                  population figures, link discovery, mirroring, notifications).
* ``plans``     - named queries that bind the operators to the warehouse tables
                  under one root folder; each takes ``(spark, root)``.
* ``streaming`` - Structured Streaming forms of the consumer, the result-file log
                  and the incremental observation tables.
"""

__version__ = "0.1.0"
