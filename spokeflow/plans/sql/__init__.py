"""What the queries return, stated a second time in DuckDB's SQL so that tests can compare the two.

Each file is named after its query and reads the data folder's tables as views. A first line of the
form ``-- with: a, b`` puts the common table expressions in ``shared/a.sql`` and ``shared/b.sql``
in front of it.
"""

from importlib.resources import files

_CTE_DIRECTIVE = "-- with:"


def duckdb_statements() -> dict[str, str]:
    """One complete statement per query name."""
    found = (file for file in files(__name__).iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), _expand_ctes(file.read_text("utf-8")))
            for file in found
        )
    )


def _expand_ctes(text: str) -> str:
    first_line, _, body = text.partition("\n")
    if not first_line.startswith(_CTE_DIRECTIVE):
        return text
    shared = files(__name__) / "shared"
    names = first_line.removeprefix(_CTE_DIRECTIVE).split(",")
    tables = ",\n".join(
        (shared / f"{name.strip()}.sql").read_text("utf-8").strip() for name in names
    )
    return f"WITH\n{tables}\nSELECT * FROM (\n{body})"
