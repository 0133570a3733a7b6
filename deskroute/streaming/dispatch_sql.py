"""DuckDB reference SQL for the final output of the assignment stream, which must match the batch job."""

from deskroute.plans import assignment_sql

STREAM_ASSIGN_GREEDY = assignment_sql.ASSIGN_GREEDY
