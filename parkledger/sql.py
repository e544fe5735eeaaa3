"""Plain SQL statements kept beside the queries it describes.

Some queries have a plain SQL statement of their result, written for DuckDB
over the same tables registered as views under their own names. Tests run the
statement and the Spark query on the same data and compare the rows. Each
statement lives in a ``<query>.sql`` file next to the module that builds the
query.
"""

from importlib import resources

SQL_PACKAGES = ("parkledger.operators", "parkledger.sources", "parkledger.plans", "parkledger.streaming")


def plain_sql(name: str) -> str | None:
    """The SQL statement of query ``name``, or None when it has none."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_plain_sql() -> dict[str, str]:
    """Every plain SQL statement shipped with the package, by query name."""
    out = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
