"""`python -m sessionflow JOB DATA_DIR`: run one job from the command line."""

import sys

from sessionflow.cli import main

sys.exit(main())
