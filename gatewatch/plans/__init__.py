"""Named jobs.  Each takes ``(spark, data_folder)`` and returns a DataFrame.

``data_folder`` holds the raw tables (``bus_messages``, ``neighbor_polls``,
``capture_lines``, ``interface_counters``) as Parquet.
"""

from importlib import resources as _resources
import re as _re

_INCLUDE = _re.compile(r"^@([a-z_]+)@$", _re.M)


def reference_sql(name: str) -> str | None:
    """DuckDB SQL restating what job ``name`` returns, over the raw tables
    registered as views; None when the job has none.  Shared CTE blocks
    (``@block@`` lines) are expanded from ``sql/_block.sql``."""
    folder = _resources.files(__name__).joinpath("sql")
    path = folder.joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    text = path.read_text()
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: folder.joinpath(f"_{m.group(1)}.sql").read_text().strip(), text)
    return text


def reference_sql_names() -> list[str]:
    folder = _resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
