"""swapgrid: DEX swap analytics on Spark.

Decodes landed Swap event logs into one deduplicated, labelled trade table and
builds volume and order-flow marts, quality scorecards, statistical tests and
weak-label classifiers on top of it.  Every step is a DataFrame transformation;
the modules are:

- ``schemas``            declared input and output schemas
- ``functions``          column-expression helpers (256-bit hex words, rounding, statistics)
- ``sources``            readers and writers of the swap, block, checkpoint and snapshot stores
- ``operators``          decode, staging, labelling, marts, listings, quality, inference, ML, checks, ingest
- ``plans``              multi-step runs (enrich, ingest, transform, publish, refresh)
- ``streaming``          resumable streaming decode into the swap store
- ``jobs``               one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
