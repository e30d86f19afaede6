"""DataFrame -> DataFrame operators.  None collects rows or loops over keys."""
