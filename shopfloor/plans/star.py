"""Assembling the star schema from a feed, with or without earlier masters."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.dimensions import add_departments, latest_by_code, merge_into_master
from shopfloor.operators.facts import fact_rows, load_production_records
from shopfloor.schema import CODE_DIMENSIONS
from shopfloor.session import sized, stored

#: Rows up to which a stored dimension is sent to all tasks, about 100 bytes each.
SENT_ROWS = 2_000_000


@dataclass
class Star:
    """The seven star tables: five code dimensions, departments and facts."""

    customers: DataFrame
    employees: DataFrame
    items: DataFrame
    machines: DataFrame
    operations: DataFrame
    departments: DataFrame
    production_records: DataFrame
    extra: dict = field(default_factory=dict)

    def dims(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "employees": self.employees,
            "items": self.items,
            "machines": self.machines,
            "operations": self.operations,
        }

    def tables(self) -> dict[str, DataFrame]:
        return {
            **self.dims(),
            "departments": self.departments,
            "production_records": self.production_records,
        }


def feed_dimensions(feed: DataFrame) -> dict[str, DataFrame]:
    """The five code dimensions built from the feed alone."""
    return {d.table: latest_by_code(feed, d) for d in CODE_DIMENSIONS}


def merged_dimensions(feed: DataFrame, masters: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five code dimensions after upserting the feed into their masters."""
    return {
        d.table: merge_into_master(masters[d.master], latest_by_code(feed, d), d.key, change=None)
        for d in CODE_DIMENSIONS
    }


def stored_dimensions(feed: DataFrame, masters: dict[str, DataFrame], sent_rows: int = SENT_ROWS) -> dict[str, DataFrame]:
    """The merged dimensions, stored, for views that show their names beside every fact.

    A dimension of up to ``sent_rows`` rows is sent to all tasks, so that the much
    wider facts are not shuffled to meet it; a larger one is joined by its code.
    """
    out = {}
    for name, dim in merged_dimensions(feed, masters).items():
        dim = stored(sized(dim), name)
        out[name] = F.broadcast(dim) if dim.count() <= sent_rows else dim
    return out


def build_star(feed: DataFrame, masters: dict[str, DataFrame] | None = None, **fact_opts) -> Star:
    """The star of one feed: dimensions from the feed (merged into ``masters``
    when given) and facts numbered in seq order."""
    if masters is None:
        dims = feed_dimensions(feed)
        departments = add_departments(feed)
    else:
        dims = merged_dimensions(feed, masters)
        departments = add_departments(feed, masters["department_master"])
    return Star(
        **dims,
        departments=departments,
        production_records=load_production_records(feed, **fact_opts),
    )


def report_facts(feed: DataFrame) -> DataFrame:
    """Facts for aggregate reports: every fact column but the id and load time."""
    return fact_rows(feed)


def slice_star(star: Star, items: DataFrame | None = None, quarters=None) -> Star:
    """Dashboard slicers: a star whose facts are restricted to the given item
    codes (a one-column DataFrame, exact match) and calendar quarters
    ((year, quarter) pairs).  Dimensions are kept whole, so every report run on
    the sliced star sees only the chosen facts."""
    from shopfloor.operators.analyses import slice_by_quarters, slice_facts

    facts = slice_facts(star.production_records, items)
    if quarters:
        facts = slice_by_quarters(facts, quarters)
    return Star(**{**star.tables(), "production_records": facts}, extra=dict(star.extra))
