"""ludoteca: Spark jobs over game-library usage snapshots and store catalog documents.

Subpackages: `sources` (tables, landed files, fetch), `functions` (column functions),
`operators` (generic relational and sketch operators), `plans` (DataFrame -> DataFrame
table builders), `streaming` (incremental ingest and keyed state). `jobs` runs each plan
over the stored tables.
"""
