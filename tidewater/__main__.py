"""``python -m tidewater JOB DATA_DIR ...`` runs one job (see ``tidewater.cli``)."""

import sys

from tidewater.cli import main

sys.exit(main())
