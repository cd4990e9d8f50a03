"""Reading inputs and storing tables, models and reports."""
