"""Quoting and escaping for SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote a column or table name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
