"""Reference SQL (DuckDB dialect) stating what each query returns, over tables named as inputs.

These are independent, plainly written statements of the queries, used to check the Spark plans.
One that builds on others names them in braces.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: load_sql(other[1]), text)
