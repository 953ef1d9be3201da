"""reelscope: compare the film catalogues and ratings of several providers on Spark.

The package turns raw provider deliveries (a block-structured rating dump, a
comma-separated title list, review rows and staged partner feeds) into one
table of ratings keyed by a normalised title, builds a per-title summary, and
answers catalogue questions over it: size, overlap, averages, most common
release year and well-rated exclusives.

Layout:

- ``functions``: column expressions (lenient numbers, dates, title keys).
- ``sources``: readers for each raw input and the sinks that write results.
- ``operators``: DataFrame-to-DataFrame building blocks (block fill, unify,
  summary, reports, sketches, similarity, models).
- ``plans``: jobs of ``(spark, data_dir)`` that read the raw tables and run
  one report each, plus the whole market-study run.
- ``streaming``: incremental ingest of files as they are delivered.
"""

__version__ = "0.1.0"
