"""Reading the shop tables and uploaded workbooks, validating inputs and writing results."""

from tendero.sources.sinks import write_result
from tendero.sources.tables import (
    InputValidationError,
    load_table,
    missing_columns,
    read_table,
    validate_inputs,
)

__all__ = ["InputValidationError", "load_table", "missing_columns", "read_table", "validate_inputs", "write_result"]
