"""Jobs of the layered pipeline: ingest, refine, publish and the quality suite.

Each job reads and writes the tables of a :class:`stratum.sources.warehouse.Warehouse`
and appends one row per task to its run log.
"""
