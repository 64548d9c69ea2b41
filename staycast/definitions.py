"""Reference implementations in DuckDB SQL, used by the tests to validate the Spark jobs.

Each ``.sql`` file is named after its job and stored in the adjacent ``sql`` directory. A ``$name`` placeholder
expands to the query in ``name.sql``, so subqueries shared by several jobs are defined only once.
"""

from importlib import resources
from string import Template

_PACKAGES = ("staycast.plans", "staycast.streaming", "staycast.operators")


def collect_sql_definitions() -> dict[str, str]:
    """Return all SQL definitions by name, each expanded into a self-contained query over the input tables."""
    templates = {
        sql_file.name.removesuffix(".sql"): Template(sql_file.read_text())
        for package in _PACKAGES
        for sql_file in (resources.files(package) / "sql").iterdir()
    }

    def render_query(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {ref: f"(\n{render_query(ref)})" for ref in template.get_identifiers()}
        )

    return {name: render_query(name) for name in sorted(templates)}
