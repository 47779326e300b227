"""Integer packing to reduce the shuffle size of wide rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def shuffle_with_packed_integers(
    rows: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the integer columns, apply `shuffle_fn`, then unpack them.

    `shuffle_fn` must preserve its input columns and must not read the integer columns.

    Each column takes eight bytes in a shuffled row, although most counts fit in one. Integers are therefore packed
    losslessly into two arrays: the low seven bits, and the high bits, which are almost always 0 and compress well.
    """
    int_columns = [name for name, dtype in rows.dtypes if dtype == "int"]
    if not int_columns:
        return shuffle_fn(rows)
    packed = rows.selectExpr(
        *(name for name in rows.columns if name not in int_columns),
        f"array({', '.join(f'tinyint({name} & 127)' for name in int_columns)}) AS _low_bits",
        f"array({', '.join(f'shiftright({name}, 7)' for name in int_columns)}) AS _high_bits",
    )
    shuffled = shuffle_fn(packed)
    unpack_exprs = {
        name: f"shiftleft(_high_bits[{i}], 7) | _low_bits[{i}] AS {name}"
        for i, name in enumerate(int_columns)
    }
    return shuffled.selectExpr(
        *(unpack_exprs.get(name, name) for name in rows.columns),
        *shuffled.drop(*packed.columns).columns,
    )
