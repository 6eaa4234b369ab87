"""Column helpers that complement ``pyspark.sql.functions``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def struct_of(**fields: ColumnOrName) -> Column:
    return F.struct(*alias_columns(fields))


def explode_structs(*structs: Column) -> Column:
    """Generate one row per struct, expanding its fields into columns."""
    return F.inline(F.array(*structs))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def int_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero. Unlike ``/``, this stays exact beyond 53 bits."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(number: Column, bound: float) -> Column:
    """Clamp the number to the range ``[-bound, bound]``."""
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), number))


def bitset_word_index(bit_index: ColumnOrName) -> Column:
    """Return the index of the 64-bit bitset word that contains the given bit."""
    return F.shiftright(bit_index, 6)


def bitset_bit_mask(bit_index: ColumnOrName) -> Column:
    """Return the mask for the given bit within the word at ``bitset_word_index``."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        as_column(bit_index).bitwiseAND(63).cast("int"),
    )


def decode_utf8(binary: ColumnOrName) -> Column:
    """Decode bytes as UTF-8. Invalid sequences become the Unicode replacement character."""
    return F.make_valid_utf8(as_column(binary).cast("string"))


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters and projections."""
    return F.explode(F.array(expression))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
