"""fleetwatch: fleet-wide database telemetry analytics on Spark.

Session, request, wait, lock and memory snapshots, ring-buffer records,
cached-plan statistics and captured XML event files from many database
servers are analysed as DataFrame jobs: who runs and waits, who blocks whom,
which statements fail, deadlock or run long, where CPU and memory go, and
which settings deviate from recommended values.

Layout:
    sources    declared table schemas, readers, writers
    functions  shared column expressions (XML shredding, text slicing, ...)
    operators  DataFrame -> DataFrame analyses
    plans      end-to-end jobs taking (spark, table_dir)
    streaming  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
