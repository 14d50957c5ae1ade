"""Reference DuckDB SQL queries that the tests use to verify job results.

Each job's query is in a file named after the job and reads from views named after the input tables. ``{{name}}``
expands to the query in another file, wrapped in parentheses. Files whose names end in ``_of_<table>`` are reusable
subqueries over a table of that name, which the including query must define.
"""

import re
from importlib.resources import files


def exists(name: str) -> bool:
    return (files(__package__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    template = (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
