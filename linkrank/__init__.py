"""linkrank: PageRank and link-graph analysis on Spark DataFrames.

Subpackages:

* ``sources``   - readers for the link table and for graph and rank text files; rank writers.
* ``functions`` - column expressions shared by the readers and algorithms (strict parsing, hash draws).
* ``operators`` - graph-structure and rank-vector operators (degrees, sinks, positions, top-k, ...).
* ``plans``     - the ranking algorithms (power iteration and its variants, random walks) and the
                  jobs and analyses built on them.
* ``streaming`` - Structured Streaming ingest of text lines, link degrees and log traces.
* ``queries``   - one ready-made job per question, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
