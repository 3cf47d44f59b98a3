"""The dataset catalogue: endpoint paths, families, document arrays and skill grades.

The catalogue is configuration (a few dozen rows that do not grow with the
data), so it is read once on the driver, checked for size, and turned into
literal columns instead of being joined against large tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATALOGUE_ROWS = 10_000


@dataclass(frozen=True)
class Catalogue:
    datasets: tuple[str, ...]
    families: dict[str, str]
    array_columns: dict[str, str]
    skill_grades: dict[str, tuple[str, ...]]

    @property
    def backfill_datasets(self) -> list[str]:
        return sorted(d for d in self.datasets if self.families.get(d) == "backfill")

    def array_column_of(self, dataset: Column) -> Column:
        """The document array a snapshot dataset is flattened by; null for any other value."""
        if not self.array_columns:
            return F.lit(None).cast("string")
        pairs = [x for k, v in sorted(self.array_columns.items()) for x in (F.lit(k), F.lit(v))]
        return F.element_at(F.create_map(*pairs), dataset)

    def grades_of(self, dataset: Column) -> Column:
        """The grade list of a dataset that takes grades; null for any other value."""
        graded = {k: v for k, v in self.skill_grades.items() if v}
        if not graded:
            return F.lit(None).cast("array<string>")
        pairs = [x for k, v in sorted(graded.items()) for x in (F.lit(k), F.array(*[F.lit(g) for g in v]))]
        return F.element_at(F.create_map(*pairs), dataset)


def load_catalogue(catalogue: DataFrame) -> Catalogue:
    """Read the catalogue on the driver after checking it is configuration-sized."""
    rows = catalogue.select("dataset", "family", "array_column", "skill_grades").limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError(f"dataset catalogue exceeds {MAX_CATALOGUE_ROWS} rows; it is meant to be configuration")
    return Catalogue(
        datasets=tuple(r.dataset for r in rows),
        families={r.dataset: r.family for r in rows},
        array_columns={r.dataset: r.array_column for r in rows if r.array_column is not None},
        skill_grades={r.dataset: tuple(r.skill_grades or ()) for r in rows},
    )
