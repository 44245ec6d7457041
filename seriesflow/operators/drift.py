"""How far the newest values of each series have moved from earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _compare(keys: Sequence[str], columns: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """A function from one series' rows to the distances of its columns."""
    def compare(rows: pa.Table) -> pa.Table:
        is_new, found = rows["_new"], []
        for i, column in enumerate(columns):
            values = rows[f"_value_{i}"]
            old, new = (np.sort(values.filter(side).drop_null().to_numpy()) for side in (pc.invert(is_new), is_new))
            if not len(old) or not len(new):
                continue
            at = np.concatenate([old, new])
            gap = np.abs(np.searchsorted(old, at, "right") / len(old) - np.searchsorted(new, at, "right") / len(new))
            outside = np.searchsorted(new, old[0], "left") + len(new) - np.searchsorted(new, old[-1], "right")
            found.append((column, len(old), len(new), float(gap.max()), int(outside)))
        out = {k: pa.array([rows[k][0].as_py()] * len(found), rows.schema.field(k).type) for k in keys}
        types = {"column": pa.string(), "n_train": pa.int64(), "n_test": pa.int64(), "statistic": pa.float64(), "outside": pa.int64()}
        return pa.table(out | {name: pa.array([f[i] for f in found], t) for i, (name, t) in enumerate(types.items())})

    return compare


def distribution_drift(rows: DataFrame, columns: Sequence[str], is_new: F.Column, keys: Sequence[str], digits: int = 6) -> DataFrame:
    """(keys, column, n_train, n_test, statistic, outside) per series and column.

    ``statistic`` is the Kolmogorov-Smirnov distance between the new values and
    the others. ``outside`` counts new values beyond the smallest or largest
    other one. Nulls are left out; values are compared to ``digits`` places.
    Columns without values on either side get no row. A series has one row a
    day, so all its columns are compared in one place.
    """
    values = [F.round(F.col(c).cast("double"), digits).alias(f"_value_{i}") for i, c in enumerate(columns)]
    sides = rows.select(*keys, is_new.alias("_new"), *values).where("_new is not null")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sides.select(*keys).schema)
    return sides.groupBy(*keys).applyInArrow(
        _compare(keys, columns), f"{types}, column string, n_train long, n_test long, statistic double, outside long")
