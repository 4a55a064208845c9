"""Queries, one function per query taking (spark, tables_folder), and jobs with side effects.

``topic_reports``  the application topic: decoding, metrics, checks, reconciliation
``dashboard``      metric changelogs, overview totals and deltas, one whole refresh
``intake``         profile answers to candidates, submissions to applications
``streams``        the streaming jobs run to completion over tables read as streams
``store_changes``  deletes with the store's cascade rules

Reference SQL for DuckDB sits beside them as ``<query>.sql``.
"""
