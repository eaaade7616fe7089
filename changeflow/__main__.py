"""``python -m changeflow``: see :mod:`changeflow.cli`."""

import sys

from changeflow.cli import main

sys.exit(main())
