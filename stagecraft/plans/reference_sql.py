"""Reference SQL of the jobs whose results SQL can state exactly.

Each ``<job>.sql`` file beside the job modules is DuckDB SQL over the dataset
tables registered as views under their own names. A file whose first line is
``-- after common/<name>.sql`` goes on from the CTEs of that file. Tests run
the SQL and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of this package."""
    folder = resources.files(__package__)
    found = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text(encoding="utf-8")
            if text.startswith("-- after "):
                head, text = text.split("\n", 1)
                text = folder.joinpath(head.removeprefix("-- after ")).read_text(encoding="utf-8").rstrip() + text
            found[entry.name[:-4]] = text
    return found
