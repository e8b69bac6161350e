"""Restartable ingest of upload lines, one committed group of file deliveries after another.

A delivery is all lines of one path with one load time.  The table of checked lines keeps a record
of the deliveries in each part, and a part counts only once that record is complete.  So the job can
be stopped at any moment: the next run goes on after the last committed delivery, and lines of an
unfinished one are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.session import run_dir, stage
from pointshape.streaming.current import CurrentTable
from pointshape.streaming.jobs import checked_lines_stream, table_of


def ingest_deliveries(lines: DataFrame, point_sets: DataFrame, out: str, complete: bool = True, groups: int = 4) -> CurrentTable:
    """Check and store the lines of all deliveries that are not committed yet; return the table of checked lines.

    Deliveries arrive in order of their load time.  As long as more lines may follow (``complete`` is
    false), those of the latest load time wait for the next run.  A delivery that has gained lines
    since it was committed is taken again as a whole.  At most ``groups`` parts are written.
    """
    table = table_of(lines.sparkSession, out, "lines")
    found = lines.groupBy("path", "loaded_at").agg(F.count_distinct("line_no").alias("n_lines"))
    if not complete:
        newest = lines.agg(F.max("loaded_at")).first()[0]
        found = found.where(F.col("loaded_at") < F.lit(newest))
    record = table.notes()
    if record is not None:
        found = found.join(record, ["path", "loaded_at", "n_lines"], "left_anti")
    found = stage(found, f"{run_dir(lines.sparkSession, 'deliveries')}/found")
    # Groups of about equally many deliveries, the oldest first.
    time = F.unix_micros("loaded_at")
    ends = found.agg(F.percentile_approx(time, [i / groups for i in range(1, groups + 1)])).first()[0] or []
    low = None
    for high in sorted(set(ends)):
        group = found.where((time <= high) & (F.lit(True) if low is None else time > low))
        chosen = lines.join(group.select("path", "loaded_at"), ["path", "loaded_at"]).select(lines.columns)
        table.add(checked_lines_stream(chosen, point_sets), table.next_number(), note=group)
        low = high
    return table
