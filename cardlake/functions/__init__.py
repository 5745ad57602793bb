"""Column -> Column helpers: see :mod:`cardlake.functions.columns` and
:mod:`cardlake.functions.keywords`."""
