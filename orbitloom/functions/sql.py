"""Helpers for building SQL expressions."""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quote_literal(text: str) -> str:
    """Escape and quote a string literal, for statements that don't support parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def all_finite(*columns: str) -> str:
    """Build a predicate checking that no column is null, NaN or infinite. Spark orders NaN above infinity."""
    return " AND ".join(f"abs({column}) < double('inf')" for column in columns)
