"""The description of one Type 2 dimension: its key, tracked columns and validity columns."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Expiry date that marks the current (open) version of a key.
OPEN_END = dt.date(2099, 12, 31)


@dataclass(frozen=True)
class DimensionSpec:
    """How a keyed table is versioned.

    keys     -- business key columns; unique and non-NULL within a snapshot.
    tracked  -- columns whose change opens a new version. Changes in any other
                column are ignored until a tracked change carries them in.
    eff_col, exp_col -- validity columns, inclusive at both ends, day grain.
    open_end -- the expiry date of the current version.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    eff_col: str = "eff_dt"
    exp_col: str = "exp_dt"
    open_end: dt.date = OPEN_END

    def __post_init__(self):
        if not self.keys:
            raise ValueError("a dimension needs at least one key column")
        if not self.tracked:
            raise ValueError("a dimension needs at least one tracked column")
        overlap = set(self.keys) & set(self.tracked)
        if overlap:
            raise ValueError(f"key columns cannot be tracked: {sorted(overlap)}")

    @property
    def validity(self) -> tuple[str, str]:
        return (self.eff_col, self.exp_col)

    def with_tracked(self, tracked) -> "DimensionSpec":
        return DimensionSpec(tuple(self.keys), tuple(tracked), self.eff_col, self.exp_col, self.open_end)
