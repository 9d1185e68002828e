"""The weather jobs and reports, each a function of ``(spark, tables folder)``.

``tables`` is the folder holding the source tables as ``<name>.parquet``.
Jobs that store data take an optional ``work`` folder; by default each run
gets a fresh folder under ``spark.checkpoint.dir``.  Where a job's result
can be stated in SQL, a DuckDB statement of it sits beside the code as
``<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name`` (DuckDB dialect, tables as views).

    ``${other_job}`` in a file stands for the statement of that job.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\$\{(\w+)\}", lambda job: reference_sql(job[1]), text)


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
