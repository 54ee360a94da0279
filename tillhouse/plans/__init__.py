"""Jobs that write warehouse tables.

``run_*`` functions are scheduler entry points that execute a single run at a given time. The other public functions
take a source folder, execute one or more runs into ``warehouse_dir`` (default: a new scratch folder) and return the
written data.
"""

from datetime import datetime

# Default run times for a replay.
YEARLY_RUNS = (datetime(2005, 1, 1), datetime(2006, 1, 1), datetime(2007, 1, 1))
