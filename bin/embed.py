"""Entry point for ``spark-submit``, which cannot run a package directly."""

import sys

from vectorloom.__main__ import main

sys.exit(main())
