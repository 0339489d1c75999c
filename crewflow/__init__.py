"""crewflow: field-service dispatch analytics on Apache Spark.

The library turns the dispatch tables (jobs, technicians) and the request,
command, change and device logs around them into Spark DataFrame and
Structured Streaming jobs: skill matching and auto-assignment, lifecycle
replay, dispatch-board views, facet filters, intake of new rows, change-feed
merges and position tracking.

Layout:

* ``crewflow.sources``: table schemas, readers, versioned writers, JSON payloads.
* ``crewflow.functions``: column expressions shared by the operators.
* ``crewflow.operators``: DataFrame-to-DataFrame operators.
* ``crewflow.plans``: named jobs that read a folder of tables, run operators
  and write their outputs.
* ``crewflow.streaming``: the Structured Streaming forms of those jobs.
"""

__version__ = "0.1.0"
