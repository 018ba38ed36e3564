"""Column expressions that the text operators share."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

# Words are separated by ASCII white space only, exactly as ``bytes.split`` separates them.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

OutputBuilder = Callable[[Column], dict[str, Column]]


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """The words of a text; none for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def words_with_whitespace(text: Column | str) -> Column:
    """Each word with the white space after it, so that joined slices keep the text's layout."""
    return regexp_extract_all(
        null_to_empty(text), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for null."""
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    An expression that an array function's lambda mentions is otherwise computed anew for every
    element, which is quadratic in the length of a text.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """A name for a working column that no input column can have."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    rows: DataFrame, value: Column, outputs: OutputBuilder
) -> DataFrame:
    """Add the columns ``outputs(value)``, computing the costly ``value`` once per row.

    Exploding a one-element array keeps later filters from getting their own copies of ``value``.
    """
    name = temp_column_name()
    computed = rows.withColumn(name, explode(array(value)))
    return computed.withColumns(outputs(col(name))).drop(name)


def row_key(id_column: str, text_column: str) -> Column:
    """A short address that results find their row by, even if its id is null or repeated."""
    return struct(
        coalesce(col(id_column).cast("long"), xxhash64(text_column)).alias("id"),
        F.hash(text_column).alias("checksum"),
    )
