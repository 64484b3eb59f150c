"""Data-quality rules of the stored tables and how loading enforces them.

Parquet tables do not enforce keys, uniqueness, lengths or ranges, so each declared constraint
becomes a check. All row-level rules of a table are counted in one pass over it; a uniqueness
rule shuffles only its own column. Loading is all or nothing: a table is replaced only when no
row breaks a rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa import schema
from kassa.functions.measures import rounded_quantity


def text_length(c: str | Column) -> Column:
    """Length in characters once trailing spaces are cut."""
    return F.length(F.rtrim(F.col(c) if isinstance(c, str) else c))


def too_long(c: str, limit: int) -> Column:
    return text_length(c) > limit


def out_of_range(c: str, bounds: tuple[int, int]) -> Column:
    lo, hi = bounds
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def quantity_overflows(c: str = "quantity") -> Column:
    """Rounded quantity outside the four whole digits of the stored column; NULL passes."""
    limit = schema.QUANTITY_LIMIT
    return F.col(c).isNotNull() & (F.abs(rounded_quantity(c)) > limit)


def repeated_values(df: DataFrame, c: str, keep_null: bool = False) -> DataFrame:
    """(value, row_count) for values of ``c`` on two or more rows; with ``keep_null`` the NULL
    value is reported whenever it occurs."""
    counted = df.groupBy(c).agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") > 1
    if keep_null:
        bad = bad | F.col(c).isNull()
    else:
        counted = counted.where(F.col(c).isNotNull())
    return counted.where(bad)


def cut_to(c: str, limit: int) -> Column:
    """Cut excess trailing spaces beyond ``limit`` characters (valid rows have no other excess)."""
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(F.col(c)).alias(c)


@dataclass(frozen=True)
class TableRules:
    """Declared constraints of one stored table."""

    name: str
    columns: tuple[str, ...]
    key: str | None = None
    id_column: str | None = None
    id_range: tuple[int, int] = schema.SMALLINT_RANGE
    lengths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    whole_quantity: bool = False

    def row_rules(self) -> dict[str, Column]:
        rules: dict[str, Column] = {}
        if self.key:
            rules[f"{self.key} missing"] = F.col(self.key).isNull()
        if self.id_column:
            rules[f"{self.id_column} out of range"] = out_of_range(self.id_column, self.id_range)
        for c, n in self.lengths.items():
            rules[f"{c} longer than {n}"] = too_long(c, n)
        for c in self.required:
            rules[f"{c} missing"] = F.col(c).isNull()
        if self.whole_quantity:
            rules["quantity overflows four digits"] = quantity_overflows("quantity")
        return rules

    def unique_columns(self) -> tuple[str, ...]:
        return tuple(c for c in (self.key, self.id_column) if c)

    def stored(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rows as stored: lengths cut, quantity rounded, price widened, columns in order, after
        the ``keep`` columns."""
        out = []
        for c in self.columns:
            if c in self.lengths:
                out.append(cut_to(c, self.lengths[c]))
            elif self.whole_quantity and c == "quantity":
                out.append(rounded_quantity(c).cast(schema.STORED_QUANTITY).alias(c))
            elif self.whole_quantity and c == "price":
                out.append(F.col(c).cast(schema.STORED_PRICE).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*keep, *out)


CITY_RULES = TableRules(
    name="cities",
    columns=schema.CITY_COLUMNS,
    key="city_key",
    id_column="city_id",
    lengths={"city_key": schema.KEY_LENGTH},
)

BRANCH_RULES = TableRules(
    name="branches",
    columns=schema.BRANCH_COLUMNS,
    key="branch_key",
    id_column="branch_id",
    lengths={
        "branch_key": schema.KEY_LENGTH,
        "branch_name": schema.BRANCH_TEXT_LENGTH,
        "city_key": schema.KEY_LENGTH,
        "short_name": schema.BRANCH_TEXT_LENGTH,
        "region": schema.BRANCH_TEXT_LENGTH,
    },
)

PRODUCT_RULES = TableRules(
    name="products",
    columns=schema.PRODUCT_COLUMNS,
    key="product_key",
    id_column="product_id",
    lengths={"product_key": schema.KEY_LENGTH},
    required=("product_name",),
)

SALE_RULES = TableRules(
    name="sales",
    columns=schema.SALE_COLUMNS,
    id_column="sale_id",
    id_range=schema.INTEGER_RANGE,
    lengths={"branch_key": schema.KEY_LENGTH, "product_key": schema.KEY_LENGTH},
    whole_quantity=True,
)


class LoadRejected(ValueError):
    """A table failed its rules; nothing was stored."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        listed = ", ".join(f"{k}: {v}" for k, v in violations.items())
        super().__init__(f"{table} rejected, {listed}")


def violations(
    df: DataFrame, rules: TableRules, extra: dict[str, Column] | None = None
) -> dict[str, int]:
    """Counts of rows breaking each rule, and each ``extra`` row condition (such as malformed
    source text); empty when the table is sound."""
    checks = {**(extra or {}), **rules.row_rules()}
    found: dict[str, int] = {}
    if checks:
        counts = df.agg(
            *[F.sum(F.when(cond, 1).otherwise(0)).alias(f"_{i}") for i, cond in
              enumerate(checks.values())]
        ).first()
        found = {name: int(counts[i] or 0) for i, name in enumerate(checks)}
    for c in rules.unique_columns():
        rows = repeated_values(df.select(c), c).agg(F.sum("row_count")).first()[0]
        found[f"{c} repeated"] = int(rows or 0)
    return {k: v for k, v in found.items() if v}
