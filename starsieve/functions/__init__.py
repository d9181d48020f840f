"""Column-level functions: typed text parsing and small shared rules."""

from starsieve.functions.numbers import form_number, nan_to_null, typed_cell
from starsieve.functions.rules import collapse_label, stand_in_prediction, verdict

__all__ = ["form_number", "nan_to_null", "typed_cell", "collapse_label", "stand_in_prediction", "verdict"]
