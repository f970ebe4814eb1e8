"""DataFrame -> DataFrame operators of the marts and reports."""
