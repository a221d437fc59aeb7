"""metaforge: metadata-driven warehouse work as Spark DataFrame jobs.

The package turns warehouse listings into catalog assets and merges them
without deleting curated content, derives Data Vault hub, satellite and link
load configurations from a business model and its column lineage, and answers
dimension-and-measure requests over a declarative semantic model.

Layout:

* ``sources``   -- readers with declared schemas, JSON export splitting, sinks
* ``functions`` -- reusable Column expressions (paths, ids, ordered lists)
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- jobs that read a table folder and compose operators
* ``streaming`` -- Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
