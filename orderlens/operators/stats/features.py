"""Feature preparation: z-score standardisation and one-hot encoding."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import collect_bounded
from orderlens.functions.measures import flag, varies

# Each level becomes a column or a coefficient. Higher cardinality indicates an ID, not a factor.
MAX_LEVELS = 250_000


@dataclass(frozen=True)
class Scaling:
    """Means and sample standard deviations fitted on one DataFrame and reusable on others."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the statistics in one Spark job. A constant column's deviation is ``None``."""
        values = {name: F.expr(f"double(`{name}`)") for name in columns}
        means, stddevs = df.agg(
            F.array(*(F.avg(value) for value in values.values())),
            F.array(
                *(
                    F.when(varies(value), F.stddev_samp(value))
                    for value in values.values()
                )
            ),
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``z_<column>`` for each column. It is null if the fitted deviation is ``None``."""
        return df.withColumns(
            {
                f"z_{name}": (F.expr(f"double(`{name}`)") - mean)
                / self.deviations[name]
                for name, mean in self.means.items()
            }
        )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a z-score ``z_<column>`` for each column, fitted on ``df``. Triggers a Spark job."""
    return Scaling.fit(df, columns).apply(df)


def factor_levels(df: DataFrame, column: str) -> list[str]:
    """Return a string column's distinct non-null values in byte order. Triggers a Spark job."""
    levels_df = df.select(column).dropna().distinct()
    return sorted(
        level for (level,) in collect_bounded(levels_df, MAX_LEVELS, f"{column} levels")
    )


def level_name(column: str, level: str) -> str:
    """Return a level's indicator column name, replacing spaces and hyphens with underscores."""
    return re.sub("[ -]", "_", f"{column}_{level}")


def one_hot(df: DataFrame, column: str, drop_first: bool = True) -> DataFrame:
    """Add a 0/1 column per level, dropping the first level by default. Triggers a Spark job.

    Column name collisions (case-insensitive) are resolved by appending underscores.
    """
    value, indicators = F.col(column), {}
    used_names = {name.lower() for name in df.columns}
    for level in factor_levels(df, column)[int(drop_first) :]:
        name = level_name(column, level)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        indicators[name] = flag(value == level)
    return df.withColumns(indicators)


def indicator_array(column: str, levels: Sequence[str]) -> Column:
    """One-hot encode a column as an array. Values not in ``levels`` map to all zeros."""
    position = F.array_position(
        F.lit(list(levels)).cast("array<string>"), F.col(column)
    ).cast("int")
    zeros = F.array_repeat(F.lit(0), len(levels) - 1)
    return F.when(position > 0, F.array_insert(zeros, position, 1)).otherwise(
        F.array_repeat(F.lit(0), len(levels))
    )
