"""Functions returning Columns: casts, epoch micros, calendar and CSV fields."""
