"""Column expressions shared by the text operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted, seeded_hash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col(quoted(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names`, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def seeded_uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a SQL expression for a deterministic uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({seeded_hash(seed, salt, *keys)}, 12) + 0.5D) / {1 << 52})"
