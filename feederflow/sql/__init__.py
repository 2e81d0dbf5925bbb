"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``.sql`` file here is named for the table it computes and reads the
input tables as views named ``meter_readings``, ``transformer_snapshots``,
``breaker_events``, ``feeder_locations`` and ``band_tariffs``.  The tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def _names() -> list[str]:
    return sorted(
        e.name[:-4] for e in resources.files(__package__).iterdir() if e.name.endswith(".sql")
    )


def load(name: str) -> str:
    """Text of ``<name>.sql``; ``{other}`` is replaced by ``(<other statement>)``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for other in _names():
        token = "{" + other + "}"
        if other != name and token in text:
            text = text.replace(token, "(\n" + load(other) + "\n)")
    return text


def oracle_queries() -> dict[str, str]:
    """All statements, keyed by the query they state."""
    return {name: load(name) for name in _names()}
