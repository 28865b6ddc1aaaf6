"""Jobs: each function takes a SparkSession and the folder of input tables.

The functions read the input tables, run one job of the lake as a Spark plan
and return its result as a DataFrame.  Where a job can be stated in plain
SQL, the file ``<job>.sql`` beside its module states it for DuckDB over the
same tables; the test suite checks the two agree.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
