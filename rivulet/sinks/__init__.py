"""Load targets: snapshot tables, merge-on-read upserts, typed bulk loads,
dead letters, linked parent/child writes, step reuse and JDBC writes."""

from rivulet.sinks.bulk import BulkLoad, bulk_insert, cast_rejects, load_rows, typed_load_frame
from rivulet.sinks.composite import Level, write_linked
from rivulet.sinks.reuse import StepStore
from rivulet.sinks.tables import FileTable, MergeOnReadTable

__all__ = ["BulkLoad", "bulk_insert", "cast_rejects", "load_rows", "typed_load_frame", "Level",
           "write_linked", "StepStore", "FileTable", "MergeOnReadTable"]
