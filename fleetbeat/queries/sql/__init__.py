"""What each exact query returns, stated in plain DuckDB SQL over views of the input tables.

The statements use whole-table windows and all-pairs joins on purpose: they are the simplest way
to say what is meant, and the tests hold the distributed plans to them.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """The SQL in `<name>.sql`, with each `{{other}}` replaced by that statement as a subquery."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", text
    )
