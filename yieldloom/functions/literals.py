"""SQL literals for constants and manually maintained lists. Use ``lit`` for ingested text."""

from collections.abc import Iterable


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))
