"""tripflow: Spark jobs over a log of passenger trips ("teleports").

The library reads and cleans a trip log and its passenger names, counts
trips by calendar month, ranks frequent travellers, rebuilds each
traveller's route, finds passengers who travel together, pseudonymises
the tables consistently, loads raw feed files and writes sorted CSV
reports.  Every operator is a lazy function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst plans it and the
work spreads over the cluster.
"""

from tripflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
