"""Input column specification for the regression models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull


@dataclass(frozen=True)
class FeatureSpec:
    """The key, label and feature columns of a regression problem.

    ``key`` identifies a row. Models train on the rows whose ``label`` is not null. Features must be non-null:
    ``numeric`` columns are used as is, and ``categorical`` columns are one-hot encoded as a 0/1 flag per value.
    No model materializes the flags, and the last (``wide``) categorical column may have one distinct value per row.
    """

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def narrow(self) -> tuple[str, ...]:
        return self.categorical[:-1]

    @property
    def wide(self) -> str:
        return self.categorical[-1]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def training_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(self.label)).select(
            self.key, self.label, *self.features
        )
