"""DuckDB reference implementations of the named queries, used to test them.

They favour straightforward SQL over performance. ``<name>.sql`` may select from other statements
by name, declaring these dependencies on a first line of the form ``-- uses: a, b``.
"""

from collections.abc import Collection
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def statement(name: str, given: Collection[str] = ()) -> str:
    """Build the query for ``name`` over the input tables and the ``given`` intermediate results."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or cte_name in given:
            return
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
