"""Reports.

Reports that take a ``source_dir`` show the current state of the source tables. Reports that take a ``data_dir`` query
sales, and accept either a loaded warehouse directory or a source directory.
"""

from tillhouse.functions.dates import Period

# Default date range for reports that take a period.
REPORT_PERIOD = Period.years(2005, 2006)
