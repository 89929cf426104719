"""Names, literals, missing values and repeatable randomness."""

from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """A column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """A double literal that keeps every bit; a bare `0.1` would be a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(items)})"


def name_at(names: Sequence[str], position: str) -> str:
    """The name at a position from 0, so that big aggregations can group by a cheap integer."""
    return f"{array(map(text, names))}[{position}]"


def is_finite(name: str) -> str:
    """True for an ordinary number, false for NaN and infinities, null for null."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> str:
    """The column as a double, with NaN and infinities turned into null."""
    return f"IF({is_finite(name)}, double({quoted(name)}), NULL)"


def seeded_hash(seed: int, purpose: str, *keys: str) -> str:
    """64 random bits that depend on the keys alone, not on row order or partitioning.

    Each `purpose` gives an independent stream. Distinct values of one bigint key never collide.
    """
    return f"xxhash64({text(f'{purpose}:{seed}')}, {', '.join(keys)})"


def seeded_choice(choices: int, seed: int, purpose: str, *keys: str) -> str:
    """A repeatable uniform draw from 0 to `choices` - 1."""
    return f"int(pmod({seeded_hash(seed, purpose, *keys)}, {choices}))"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """The bin of a value from `low` to `high`; only the last bin includes its upper edge.

    A constant column falls in the middle bin, and null stays null.
    """
    return f"""CASE WHEN {value} IS NULL THEN NULL
        WHEN {low} = {high} THEN {bins // 2}
        ELSE int(least({bins - 1}, floor(({value} - {low}) * {bins} / ({high} - {low})))) END"""
