"""What a dimension's name in a request stands for."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, month, quarter, weekday

from tillhouse.functions.times import GRAINS, period_start
from tillhouse.metrics.definitions import (
    CATEGORICAL_DIMENSIONS,
    ENTITIES,
    TIME_DIMENSIONS,
)
from tillhouse.plans.tables import CUSTOMERS, ENRICHED

# Stands for the time dimension of whichever table a measure comes from.
PERIOD = "period"

# Positions in the calendar that recur, to compare seasons across years. Monday is day 1.
SEASONAL_DATE_PARTS = {
    "day_of_week": lambda day: weekday(day) + 1,
    "month_of_year": month,
    "quarter_of_year": quarter,
}


class MetricRequestError(ValueError):
    """A request names something that is not defined, or asks for a slice that has no meaning."""


@dataclass(frozen=True)
class Dimension:
    """A column of a table, and for a date the grain or season that is taken of it."""

    table: str
    column: str
    time_part: str | None = None

    @classmethod
    def named(cls, name: str, measured_table: str) -> "Dimension":
        """The dimension ``brand``, ``product``, ``order_day__month`` or the like, for the measures of a table.

        An item has one customer, so item measures can use the customers' dimensions too. The reverse would count a
        customer once for each of their items, and is refused.
        """
        base, _, part = name.partition("__")
        for table in dict.fromkeys([measured_table, CUSTOMERS]):
            if base in (PERIOD, TIME_DIMENSIONS[table].name):
                if part and part not in (*GRAINS, *SEASONAL_DATE_PARTS):
                    raise MetricRequestError(
                        f"unknown time grain {part!r}; known: {', '.join((*GRAINS, *SEASONAL_DATE_PARTS))}"
                    )
                return cls(table, TIME_DIMENSIONS[table].column, part or "day")
            if name in CATEGORICAL_DIMENSIONS[table]:
                return cls(table, name)
            if name in ENTITIES[table]:
                return cls(table, ENTITIES[table][name])
        if (
            name in (*CATEGORICAL_DIMENSIONS[ENRICHED], *ENTITIES[ENRICHED])
            or base == TIME_DIMENSIONS[ENRICHED].name
        ):
            raise MetricRequestError(
                f"customer metrics cannot be sliced or filtered by the item dimension {name!r}"
            )
        raise MetricRequestError(
            f"unknown dimension {name!r}; known: {', '.join(get_dimension_names())}"
        )

    @property
    def is_entity(self) -> bool:
        """Whether the values are ids, of which there may be nearly as many as rows."""
        return self.column in ENTITIES[self.table].values()

    @property
    def label_type(self) -> str:
        """The type in which the values are reported."""
        if self.time_part:
            return "date" if self.time_part in GRAINS else "int"
        return "bigint" if self.is_entity else "string"

    def value(self) -> Column:
        """The value in its own type, which is what filters compare."""
        column = col(self.column)
        if self.time_part is None:
            return column
        return (
            SEASONAL_DATE_PARTS[self.time_part](column)
            if self.time_part in SEASONAL_DATE_PARTS
            else period_start(column, self.time_part)
        )

    def label(self) -> Column:
        """The value as it is reported."""
        return self.value().cast(self.label_type)


def get_dimension_names() -> list[str]:
    """The names of all dimensions and entities."""
    timeless = {
        name
        for names in (*CATEGORICAL_DIMENSIONS.values(), *ENTITIES.values())
        for name in names
    }
    return sorted(
        {PERIOD, *timeless, *(time.name for time in TIME_DIMENSIONS.values())}
    )
