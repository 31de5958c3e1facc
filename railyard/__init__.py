"""railyard: convert timetable-planning exports into GTFS feeds with Spark.

The package is a set of DataFrame functions.  Every job reads the raw export
tables (lines of the table files, lines of the line files, stored planner
answers and the vehicle-type lookup), derives typed staging tables from them
and builds the feed tables agency, stops, routes, trips, stop_times,
calendar, calendar_dates, transfers and shapes, plus quality reports and
timetable analytics.

Layout:

* ``sources``   – readers for the raw tables and the record decoders.
* ``functions`` – column expressions shared by several jobs (field
  splitting, clock formatting, day masks, Easter, map projection).
* ``operators`` – generic relational building blocks (last-write-wins,
  interval lookup, connected components).
* ``plans``     – the conversion jobs and reports themselves.
* ``streaming`` – continuous and incremental maintenance of stop_times.
"""

from railyard.session import configure_session
from railyard.sources.tables import ExportTables, load_export

__all__ = ["ExportTables", "configure_session", "load_export"]
