"""vitrine: Spark jobs over showcase-site catalogs and the tab clicks that select from them.

A showcase site publishes ordered catalogs (project case studies, a tech-stack grid, a
work-history timeline and short string lists). Visitors open the site and click project
tabs. The jobs in this package number catalog entries by their displayed position, expand
their nested lists, validate and ingest them, and work out which entry every visit has
open, in batch and with Structured Streaming.

Layout:

* ``vitrine.sources``    declared schemas and table readers
* ``vitrine.functions``  column expressions (labels, keys, scores, list joins)
* ``vitrine.operators``  DataFrame operators (dedupe, positions, ordered scans, selection)
* ``vitrine.plans``      named jobs taking ``(spark, base_dir)``, each returning a DataFrame
* ``vitrine.streaming``  Structured Streaming jobs over the click log
"""

from vitrine.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
