"""``python -m txnrisk``: see ``txnrisk.cli``."""

import sys

from txnrisk.cli import main

sys.exit(main())
