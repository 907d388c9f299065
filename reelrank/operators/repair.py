"""Repair of catalog records split across two rows by an unquoted newline in the overview.

The *head* row ends with the first part of the overview. The *tail* is the next row in source order.
It holds the rest of the overview and all later fields as strings, shifted into the leading columns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import safe_int, safe_number
from reelrank.operators.ranking import number_rows
from reelrank.sources.schemas import CATALOG_COLUMNS

_COLUMN_NAMES = list(CATALOG_COLUMNS)
_COLUMNS_AFTER_BREAK = _COLUMN_NAMES[_COLUMN_NAMES.index("overview") + 1 :]
_IN_TAIL = _COLUMN_NAMES[: len(_COLUMNS_AFTER_BREAK) + 1]
_BEYOND_TAIL = _COLUMN_NAMES[len(_COLUMNS_AFTER_BREAK) + 1 :]


def merge_split_records(raw_df: DataFrame) -> DataFrame:
    """Merge each head/tail pair into a raw row with the head's order and ``tail_row_order``."""
    has_id = safe_int(F.col("id")).isNotNull()
    heads = raw_df.filter(has_id & _all_null(_COLUMNS_AFTER_BREAK))
    tails = raw_df.filter(~has_id & _all_null(_BEYOND_TAIL) & ~_all_null(_IN_TAIL))
    # Sort only the row_order column; the few split rows then look up their positions.
    positions = number_rows(raw_df.select("row_order"), ["row_order"], "place")
    aligned_tails = tails.join(positions, "row_order").select(
        (F.col("place") - 1).alias("place"),
        F.col("row_order").alias("tail_row_order"),
        F.array(*_IN_TAIL).alias("fields"),
    )
    parsers = {"string": lambda text: text, "double": safe_number, "bigint": safe_int}
    fields = F.col("fields")
    prefix = F.col("overview")
    recovered = {
        name: parsers[CATALOG_COLUMNS[name]](fields[i])
        for i, name in enumerate(_COLUMNS_AFTER_BREAK, 1)
    }
    overview = F.coalesce(F.concat(prefix, F.lit("\n"), fields[0]), prefix, fields[0])
    return (
        heads.join(positions, "row_order")
        .join(aligned_tails, "place")
        .withColumns(recovered | {"overview": overview})
        .select(*raw_df.columns, "tail_row_order")
    )


def replace_split_records(raw_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Replace each head/tail pair in the raw catalog with its :func:`merge_split_records` row."""
    split_keys = merged_df.select(
        F.explode(F.array("row_order", "tail_row_order")).alias("row_order")
    )
    return raw_df.join(split_keys, "row_order", "left_anti").unionByName(
        merged_df.drop("tail_row_order")
    )


def _all_null(columns: list[str]) -> Column:
    return reduce(lambda acc, name: acc & F.col(name).isNull(), columns, F.lit(True))
