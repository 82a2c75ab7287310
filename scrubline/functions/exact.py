"""Exact summation of numbers of any magnitude and precision.

With doubles, 0.3 - 0.1 - 0.2 is negative, and no single decimal type fits both a large sum and a long fraction. Each
number is therefore split into three parts that are summed separately: the integer part, the first 24 decimal places,
and a residual stored as a double.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, min_by, struct

# Precision is one digit below the maximum so that Spark can add two decimals without reducing the scale.
PART_TYPES = {"whole": "DECIMAL(37,0)", "fraction": "DECIMAL(37,24)", "rest": "DOUBLE"}


@dataclass(frozen=True)
class ExactNumber:
    """Spark SQL expressions for the integer, fractional and residual parts of a number."""

    whole: str
    fraction: str = "0"
    rest: str = "0"

    @classmethod
    def of(cls, value: str) -> ExactNumber:
        """Split a double of at most 1e15 using its decimal representation. Magnitudes >= 1e-7 have no residual."""
        small_decimal = f"CAST({value} AS DECIMAL(27,24))"
        fraction = f"""CASE WHEN {value} = bigint({value}) THEN 0BD
                            WHEN abs({value}) < 1 THEN {small_decimal}
                            ELSE CAST({value} AS DECIMAL(31,16)) % 1BD END"""
        integer_part = f"CAST(bigint({value}) AS DECIMAL(18,0))"
        return cls(
            integer_part,
            fraction,
            f"IF({value} = 0 OR abs({value}) >= 1e-7, 0, {value} - double({small_decimal}))",
        )

    @classmethod
    def named(cls, name: str, suffix: str = "") -> ExactNumber:
        """Reference the columns created by :meth:`columns` under ``name``."""
        return cls(*(f"{name}_{part}{suffix}" for part in PART_TYPES))

    def parts(self, name: str) -> dict[str, str]:
        """Return the SQL expression for each part, keyed by column name."""
        return dict(zip(astuple(ExactNumber.named(name)), astuple(self)))

    def columns(self, name: str) -> list[Column]:
        """Return the parts as aliased columns that :meth:`named` can reference."""
        return [expr(sql).alias(column) for column, sql in self.parts(name).items()]

    def each(self, template: str, *others: ExactNumber) -> ExactNumber:
        """Apply a SQL template to each part. It must be linear in its placeholders, such as ``ifnull({}, 0)``."""
        operands = zip(*map(astuple, (self, *others)))
        return ExactNumber(
            *(
                f"CAST({template.format(*exprs)} AS {data_type})"
                for exprs, data_type in zip(operands, PART_TYPES.values())
            )
        )

    def summed(self, condition: str = "true") -> ExactNumber:
        """Build a sum aggregate over the rows matching ``condition``; 0 if no rows match."""
        return self.each(f"ifnull(sum({{}}) FILTER (WHERE {condition}), 0)")

    def lowest(self, name: str) -> Column:
        """Build a min aggregate that returns a struct of :meth:`columns`, aliased as ``name``."""
        # Accumulated residuals can exceed the last decimal place.
        carry = f"CAST({self.rest} AS DECIMAL(27,24))"
        fraction = f"CAST(IF({self.rest} = 0, {self.fraction}, {self.fraction} + {carry}) AS {PART_TYPES['fraction']})"
        sort_key = ExactNumber(
            self.whole,
            fraction,
            f"IF({self.rest} = 0, 0, {self.rest} - double({carry}))",
        ).carried
        return min_by(
            struct(*self.columns(name)), struct(*sort_key.columns(name))
        ).alias(name)

    def __add__(self, other: ExactNumber) -> ExactNumber:
        return self.each("{} + {}", other)

    def __sub__(self, other: ExactNumber) -> ExactNumber:
        return self.each("{} - {}", other)

    def times(self, factor: str) -> ExactNumber:
        """Multiply by an integer ``factor``. The result is null if the factor has more than twelve digits."""
        factor = f"try_cast({factor} AS DECIMAL(12,0))"
        normalized = self.carried
        narrowed = ExactNumber(
            f"try_cast({normalized.whole} AS DECIMAL(24,0))",
            normalized.fraction,
            self.rest,
        )
        return narrowed.each(f"{{}} * {factor}")

    @property
    def carried(self) -> ExactNumber:
        """The same number with its fraction normalized to [0, 1), so that numbers can be sorted by their parts."""
        carry = f"CAST(floor({self.fraction}) AS DECIMAL(13,0))"
        return ExactNumber(
            f"({self.whole} + {carry})",
            f"CAST({self.fraction} - {carry} AS DECIMAL(24,24))",
            self.rest,
        )

    @property
    def double(self) -> str:
        """SQL for the nearest double. It preserves the sign and is 0 only if the exact value is 0."""
        decimal_sum = (
            f"double(try_cast({self.whole} AS DECIMAL(13,0)) + {self.fraction})"
        )
        double_sum = f"double({self.whole}) + double({self.fraction})"
        return f"(IF({self.fraction} = 0, double({self.whole}), ifnull({decimal_sum}, {double_sum})) + {self.rest})"

    @property
    def roundable(self) -> str:
        """SQL for a decimal that compares, rounds and truncates like the exact value at up to two decimal places."""
        thousandths = f"CAST(floor({self.fraction}, 3) AS DECIMAL(16,3))"
        remainder_sign = (
            f"tinyint(sign(double({self.fraction} - {thousandths}) + {self.rest}))"
        )
        return f"(CAST({self.whole} AS DECIMAL(31,0)) + {thousandths} + 0.0005BD * {remainder_sign})"
