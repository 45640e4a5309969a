"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each statement reads the tables as views under their own names and gives
the job's columns for the job's default parameters; tests compare the
Spark job with it.  The statements live beside the code of each job; this
module only collects them.
"""

from __future__ import annotations
from labelaudit.operators import edits as ED
from labelaudit.operators import evaluation as EV
from labelaudit.operators import fold as FO
from labelaudit.operators import metrics as ME
from labelaudit.operators import recommend as RC
from labelaudit.operators import reports as RP
from labelaudit.operators import review_view as RV
from labelaudit.operators import sampling as SA
from labelaudit.sources import changefeed as CF
from labelaudit.sources import ingest as IN
from labelaudit.sources import tables as TB
