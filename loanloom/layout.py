"""Column role configuration for loan history tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.functions.sql import quoted
from loanloom.operators.columns import (
    columns_containing,
    columns_except,
    invert_flags,
    nan_to_null,
    require_columns,
    require_numeric,
)

# Loan history columns that are 1 when a loan was never overdue by up to 5, 5-30, 30-60, 60-90 and
# over 90 days, respectively.
OVERDUE_FLAGS = (
    "is_zero_loans5",
    "is_zero_loans530",
    "is_zero_loans3060",
    "is_zero_loans6090",
    "is_zero_loans90",
)


@dataclass(frozen=True)
class HistoryLayout:
    """Column roles of a loan history. Any column not in key, sequence, dropped or ignored is a loan attribute.

    Attributes:
        key: the client id column.
        sequence: the per-client loan sequence number column; higher is more recent.
        flags: binary attributes that are inverted so that 1 means overdue.
        dropped: required input columns that are dropped because they carry no signal.
        ignored: optional input columns that do not describe the loan.
        payment_marker: the substring that identifies monthly payment status columns.
    """

    key: str = "id"
    sequence: str = "rn"
    flags: tuple[str, ...] = OVERDUE_FLAGS
    dropped: tuple[str, ...] = ("pre_loans_total_overdue",)
    ignored: tuple[str, ...] = ("shard",)
    payment_marker: str = "enc_paym"

    def check(self, history_df: DataFrame, source: str = "the loan history") -> None:
        """Validate that the required columns are present in ``history_df`` and numeric."""
        required_columns = [self.key, self.sequence, *self.dropped, *self.flags]
        require_columns(history_df, required_columns, source)
        require_numeric(history_df, required_columns, source)

    def attributes(self, history_df: DataFrame) -> list[str]:
        """Return the loan attribute column names in schema order."""
        return columns_except(
            history_df, [self.key, self.sequence, *self.dropped, *self.ignored]
        )

    def payments(self, history_df: DataFrame) -> list[str]:
        """Return the monthly payment status column names."""
        return columns_containing(history_df, self.payment_marker)

    def loans(self, history_df: DataFrame) -> DataFrame:
        """Select ``id``, ``rn`` and the attributes, drop rows with a null client id and invert the flags."""
        self.check(history_df)
        loans_df = nan_to_null(history_df).selectExpr(
            f"bigint({quoted(self.key)}) AS id",
            f"bigint({quoted(self.sequence)}) AS rn",
            *map(quoted, self.attributes(history_df)),
        )
        return invert_flags(loans_df.filter(col("id").isNotNull()), self.flags)

    def clients(self, history_df: DataFrame) -> DataFrame:
        """Return the distinct non-null client ids as column ``id``."""
        return (
            history_df.selectExpr(f"bigint({quoted(self.key)}) AS id")
            .filter(col("id").isNotNull())
            .distinct()
        )

    def to_json(self) -> str:
        """Serialize the layout to JSON so it can be saved with a table or model."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> HistoryLayout:
        """Parse a layout from a JSON object. Omitted fields keep their defaults."""
        roles = json.loads(text)
        return cls(
            **{
                role: tuple(value) if isinstance(value, list) else value
                for role, value in roles.items()
            }
        )


STANDARD_LAYOUT = HistoryLayout()
