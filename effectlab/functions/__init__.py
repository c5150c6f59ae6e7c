"""Column-level helpers: missing tests, spreads, RMSE, fills and seeded hashes."""

from effectlab.functions.columns import (any_missing, fill_missing, full_row_hash, is_missing,
                                         missing_flags, nan_to_null, rmse, row_key, seeded_hash,
                                         spread)

__all__ = ["any_missing", "fill_missing", "full_row_hash", "is_missing", "missing_flags",
           "nan_to_null", "rmse", "row_key", "seeded_hash", "spread"]
